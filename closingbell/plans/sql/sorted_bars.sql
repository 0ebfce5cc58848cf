SELECT * FROM eod_bars ORDER BY date ASC NULLS LAST, symbol ASC NULLS LAST
