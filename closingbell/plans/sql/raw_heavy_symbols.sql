-- Symbols holding at least one percent of raw_eod rows.
WITH c AS (SELECT symbol, count(*) AS n FROM raw_eod WHERE symbol IS NOT NULL GROUP BY symbol),
t AS (SELECT count(*) AS total FROM raw_eod)
SELECT symbol, n / total AS share_estimate FROM c, t WHERE n / total >= 0.01
