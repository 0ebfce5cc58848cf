WITH g AS (
  SELECT date IS NULL AND symbol IS NULL AS ignored, count(*) AS c FROM raw_eod GROUP BY date, symbol),
t AS (
  SELECT coalesce(sum(c), 0)::BIGINT AS n, coalesce(sum(c) FILTER (WHERE ignored), 0)::BIGINT AS m,
         coalesce(sum(c) FILTER (WHERE NOT ignored AND c > 1), 0)::BIGINT AS u FROM g)
SELECT 'date,symbol' AS check_columns, u = 0 AS success, n AS element_count, m AS missing_count, u AS unexpected_count,
       CASE WHEN n - m = 0 THEN NULL ELSE 100.0::DOUBLE * u / (n - m) END AS unexpected_percent
FROM t
