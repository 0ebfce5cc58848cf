-- Date-text format classes of raw_eod.
WITH f AS (
  SELECT CASE WHEN date IS NULL THEN 'null'
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{4}') THEN 'iso_datetime_offset'
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN 'iso_datetime_z'
              WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'slash_date'
              ELSE 'other' END AS format,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(date, 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END AS ts,
         try_strptime(date, '%m/%d/%Y') AS slash
  FROM raw_eod)
SELECT format, count(*) AS rows,
       count(*) FILTER (WHERE (format = 'slash_date' AND slash IS NOT NULL) OR (format NOT IN ('slash_date', 'null', 'other') AND ts IS NOT NULL)) AS valid_rows
FROM f GROUP BY format
