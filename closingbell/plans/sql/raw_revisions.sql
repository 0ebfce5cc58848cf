-- Keys of usable raw_eod rows landed with two or more distinct value tuples.
WITH usable AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(date, 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END AS ts, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume, adj_close, landed_at, batch_id
  FROM raw_eod),
v AS (
  SELECT ts, symbol, count(*) AS c, min(landed_at) AS f, max(landed_at) AS l,
         min(adj_close) FILTER (WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)) AS amin,
         max(adj_close) FILTER (WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)) AS amax
  FROM usable WHERE ts IS NOT NULL AND symbol IS NOT NULL
  GROUP BY ts, symbol, open, high, low, close, volume, adj_close)
SELECT ts AS date, symbol, count(*) AS versions, sum(c)::BIGINT AS copies, min(f) AS first_landed_at,
       max(l) AS last_landed_at, min(amin) AS min_adj_close, max(amax) AS max_adj_close
FROM v GROUP BY ts, symbol HAVING count(*) >= 2
