WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE date IS NULL) AS u1,
         count(*) FILTER (WHERE symbol IS NULL) AS u2,
         count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS u3,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS u4,
         count(*) FILTER (WHERE volume IS NULL) AS u5
  FROM raw_eod),
c AS (
  SELECT 1 AS k, 'date' AS check_columns, n, u1 AS u FROM t
  UNION ALL SELECT 2, 'symbol', n, u2 FROM t
  UNION ALL SELECT 3, 'open', n, u3 FROM t
  UNION ALL SELECT 4, 'close', n, u4 FROM t
  UNION ALL SELECT 5, 'volume', n, u5 FROM t)
SELECT check_columns, u = 0 AS success, n AS element_count, 0::BIGINT AS missing_count, u AS unexpected_count,
       CASE WHEN n = 0 THEN NULL ELSE 100.0::DOUBLE * u / n END AS unexpected_percent
FROM c
