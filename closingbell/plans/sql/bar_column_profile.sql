WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE date IS NOT NULL) AS p1,
         count(*) FILTER (WHERE symbol IS NOT NULL) AS p2,
         count(*) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS p3,
         count(*) FILTER (WHERE high IS NOT NULL AND NOT isnan(high)) AS p4,
         count(*) FILTER (WHERE low IS NOT NULL AND NOT isnan(low)) AS p5,
         count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS p6,
         count(*) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS p7,
         count(*) FILTER (WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)) AS p8
  FROM eod_bars)
SELECT 1 AS position, 'date' AS column_name, 'timestamp' AS data_type, p1 AS non_missing, n AS row_count FROM t
UNION ALL SELECT 2, 'symbol', 'string', p2, n FROM t
UNION ALL SELECT 3, 'open', 'double', p3, n FROM t
UNION ALL SELECT 4, 'high', 'double', p4, n FROM t
UNION ALL SELECT 5, 'low', 'double', p5, n FROM t
UNION ALL SELECT 6, 'close', 'double', p6, n FROM t
UNION ALL SELECT 7, 'volume', 'double', p7, n FROM t
UNION ALL SELECT 8, 'adj_close', 'double', p8, n FROM t
