SELECT symbol, count(*) AS rows FROM eod_bars b
WHERE symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM symbol_listings l WHERE l.symbol = b.symbol)
GROUP BY symbol
