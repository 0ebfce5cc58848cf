SELECT * FROM eod_bars
ORDER BY date NULLS LAST, symbol NULLS LAST, open NULLS LAST, high NULLS LAST, low NULLS LAST,
         close NULLS LAST, volume NULLS LAST, adj_close NULLS LAST
LIMIT 1000 OFFSET 0
