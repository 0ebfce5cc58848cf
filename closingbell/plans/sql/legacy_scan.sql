SELECT * FROM eod_bars_legacy
