SELECT symbol, exchange, listed_on, delisted_on FROM symbol_listings l
WHERE NOT EXISTS (SELECT 1 FROM eod_bars b WHERE b.symbol = l.symbol)
