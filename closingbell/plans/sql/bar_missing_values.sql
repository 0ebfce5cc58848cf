WITH t AS (
  SELECT count(*) FILTER (WHERE date IS NULL) AS z1,
         count(*) FILTER (WHERE symbol IS NULL) AS z2,
         count(*) FILTER (WHERE open IS NULL) AS z3, count(*) FILTER (WHERE isnan(open)) AS q3,
         count(*) FILTER (WHERE high IS NULL) AS z4, count(*) FILTER (WHERE isnan(high)) AS q4,
         count(*) FILTER (WHERE low IS NULL) AS z5, count(*) FILTER (WHERE isnan(low)) AS q5,
         count(*) FILTER (WHERE close IS NULL) AS z6, count(*) FILTER (WHERE isnan(close)) AS q6,
         count(*) FILTER (WHERE volume IS NULL) AS z7, count(*) FILTER (WHERE isnan(volume)) AS q7,
         count(*) FILTER (WHERE adj_close IS NULL) AS z8, count(*) FILTER (WHERE isnan(adj_close)) AS q8
  FROM eod_bars)
SELECT 'date' AS column_name, z1 AS null_count, 0::BIGINT AS nan_count, z1 AS missing_count FROM t
UNION ALL SELECT 'symbol', z2, 0::BIGINT, z2 FROM t
UNION ALL SELECT 'open', z3, q3, z3 + q3 FROM t
UNION ALL SELECT 'high', z4, q4, z4 + q4 FROM t
UNION ALL SELECT 'low', z5, q5, z5 + q5 FROM t
UNION ALL SELECT 'close', z6, q6, z6 + q6 FROM t
UNION ALL SELECT 'volume', z7, q7, z7 + q7 FROM t
UNION ALL SELECT 'adj_close', z8, q8, z8 + q8 FROM t
