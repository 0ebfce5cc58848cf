-- The 18-check EOD suite on eod_bars per trading day; rows without a date form one batch.
WITH r AS (SELECT date AS batch_date, * FROM eod_bars),
a AS (
  SELECT batch_date, count(*) AS n,
         count(*) FILTER (WHERE date IS NULL) AS u2,
         count(*) FILTER (WHERE symbol IS NULL) AS u3,
         count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS u4,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS u5,
         count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS u6,
         count(*) FILTER (WHERE (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low))) AS m15,
         count(*) FILTER (WHERE NOT ((high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low)))
                           AND ((high IS NULL OR isnan(high)) OR (low IS NULL OR isnan(low)) OR high <= low)) AS u15,
         count(*) FILTER (WHERE symbol IS NULL) AS m18,
         count(*) FILTER (WHERE symbol IS NOT NULL AND symbol NOT IN ('AAPL', 'MSFT', 'AMZN', 'GOOGL', 'META', 'NVDA', 'TSLA')) AS u18
  FROM r GROUP BY batch_date),
g AS (SELECT batch_date, date IS NULL AND symbol IS NULL AS ignored, count(*) AS c FROM r GROUP BY batch_date, date, symbol),
k AS (SELECT batch_date, coalesce(sum(c) FILTER (WHERE ignored), 0)::BIGINT AS m16,
             coalesce(sum(c) FILTER (WHERE NOT ignored AND c > 1), 0)::BIGINT AS u16 FROM g GROUP BY batch_date),
rows AS (
  SELECT batch_date, 2 AS check_id, 'not_null' AS check_type, 'date' AS check_columns, n AS e, 0::BIGINT AS m, u2 AS u FROM a
  UNION ALL SELECT batch_date, 3, 'not_null', 'symbol', n, 0, u3 FROM a
  UNION ALL SELECT batch_date, 4, 'not_null', 'open', n, 0, u4 FROM a
  UNION ALL SELECT batch_date, 5, 'not_null', 'close', n, 0, u5 FROM a
  UNION ALL SELECT batch_date, 6, 'not_null', 'volume', n, 0, u6 FROM a
  UNION ALL SELECT batch_date, 15, 'pair_greater', 'high,low', n, m15, u15 FROM a
  UNION ALL SELECT a.batch_date, 16, 'compound_unique', 'date,symbol', n, m16, u16
            FROM a JOIN k ON a.batch_date IS NOT DISTINCT FROM k.batch_date
  UNION ALL SELECT batch_date, 18, 'in_set', 'symbol', n, m18, u18 FROM a)
SELECT batch_date, check_id, check_type, check_columns, u = 0 AS success, e AS element_count, m AS missing_count,
       u AS unexpected_count, CASE WHEN e - m = 0 THEN NULL ELSE 100.0::DOUBLE * u / (e - m) END AS unexpected_percent,
       NULL::VARCHAR AS observed_value
FROM rows
UNION ALL
SELECT a.batch_date, s.* FROM a, (VALUES
  (1, 'columns_match_set', NULL, true, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, 'date,symbol,open,high,low,close,volume,adj_close'),
  (7, 'of_type', 'date', true, NULL, NULL, NULL, NULL, 'timestamp'),
  (8, 'of_type', 'symbol', true, NULL, NULL, NULL, NULL, 'string'),
  (9, 'of_type', 'open', true, NULL, NULL, NULL, NULL, 'double'),
  (10, 'of_type', 'high', true, NULL, NULL, NULL, NULL, 'double'),
  (11, 'of_type', 'low', true, NULL, NULL, NULL, NULL, 'double'),
  (12, 'of_type', 'close', true, NULL, NULL, NULL, NULL, 'double'),
  (13, 'of_type', 'adj_close', true, NULL, NULL, NULL, NULL, 'double'),
  (14, 'of_type', 'volume', true, NULL, NULL, NULL, NULL, 'double')
) AS s(check_id, check_type, check_columns, success, element_count, missing_count, unexpected_count, unexpected_percent, observed_value)
UNION ALL
SELECT batch_date, 17, 'row_count_between', NULL, n >= 1, NULL, NULL, NULL, NULL, CAST(n AS VARCHAR) FROM a
