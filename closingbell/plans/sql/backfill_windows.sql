-- Runs of successive sessions without a bar of a listed symbol.
WITH sessions AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day FROM eod_bars WHERE date IS NOT NULL)),
lacking AS (
  SELECT l.symbol, s.day, s.n, s.n - row_number() OVER (PARTITION BY l.symbol ORDER BY s.n) AS island
  FROM symbol_listings l JOIN sessions s ON s.day >= l.listed_on AND (l.delisted_on IS NULL OR s.day < l.delisted_on)
  WHERE NOT EXISTS (SELECT 1 FROM eod_bars b WHERE b.symbol = l.symbol AND CAST(b.date AT TIME ZONE 'UTC' AS DATE) = s.day))
SELECT symbol, min(day) AS date_from, max(day) AS date_to, count(*) AS sessions FROM lacking GROUP BY symbol, island
