SELECT * FROM eod_bars
