-- Tickers of raw_eod spelled several ways, differing only in case or surrounding white space.
WITH s AS (SELECT symbol, count(*) AS c FROM raw_eod WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS spellings, sum(c)::BIGINT AS rows
FROM s GROUP BY 1 HAVING count(*) >= 2
