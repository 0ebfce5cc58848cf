WITH r AS (
  SELECT (high IS NULL OR isnan(high)) AS mh, (low IS NULL OR isnan(low)) AS ml, high, low FROM eod_bars),
t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE mh AND ml) AS m,
         count(*) FILTER (WHERE NOT (mh AND ml) AND (mh OR ml OR high < low)) AS u FROM r)
SELECT 'high,low' AS check_columns, u = 0 AS success, n AS element_count, m AS missing_count, u AS unexpected_count,
       CASE WHEN n - m = 0 THEN NULL ELSE 100.0::DOUBLE * u / (n - m) END AS unexpected_percent
FROM t
