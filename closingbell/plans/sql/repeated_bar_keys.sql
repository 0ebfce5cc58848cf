WITH v AS (
  SELECT date, symbol, count(*) AS c FROM eod_bars WHERE NOT (date IS NULL AND symbol IS NULL)
  GROUP BY date, symbol, open, high, low, close, volume, adj_close)
SELECT date, symbol, sum(c)::BIGINT AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY date, symbol HAVING sum(c) >= 2
