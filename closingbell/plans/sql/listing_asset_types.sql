WITH t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE asset_type IS NULL) AS m,
         count(*) FILTER (WHERE asset_type IS NOT NULL AND asset_type NOT IN ('Stock', 'ETF')) AS u
  FROM symbol_listings)
SELECT 'asset_type' AS check_columns, u = 0 AS success, n AS element_count, m AS missing_count, u AS unexpected_count,
       CASE WHEN n - m = 0 THEN NULL ELSE 100.0::DOUBLE * u / (n - m) END AS unexpected_percent
FROM t
