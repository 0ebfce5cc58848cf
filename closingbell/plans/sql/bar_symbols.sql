SELECT DISTINCT symbol FROM eod_bars
