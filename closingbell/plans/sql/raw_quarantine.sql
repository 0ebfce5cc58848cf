-- raw_eod rows that cannot be keyed, with the first reason that applies.
WITH r AS (
  SELECT CASE WHEN date IS NULL THEN 'date_null'
              WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(date, 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END) IS NULL THEN 'date_unparseable'
              WHEN symbol IS NULL THEN 'symbol_null' END AS reason,
         date, symbol, batch_id, landed_at
  FROM raw_eod)
SELECT * FROM r WHERE reason IS NOT NULL
