-- Versions of each landed bar with the time during which they were the latest known.
WITH usable AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(date, 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END AS ts, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume, adj_close, landed_at, batch_id
  FROM raw_eod),
counted AS (
  SELECT * FROM usable WHERE ts IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ts, symbol, landed_at ORDER BY batch_id DESC, close DESC NULLS LAST,
    adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
judged AS (
  SELECT *,
         row_number() OVER w = 1 OR lag(row(open, high, low, close, volume, adj_close)) OVER w IS DISTINCT FROM row(open, high, low, close, volume, adj_close) AS fresh
  FROM counted WINDOW w AS (PARTITION BY ts, symbol ORDER BY landed_at))
SELECT ts AS date, symbol, row_number() OVER w AS version, open, high, low, close, volume, adj_close, batch_id,
       landed_at AS known_from, lead(landed_at) OVER w AS known_to
FROM judged WHERE fresh WINDOW w AS (PARTITION BY ts, symbol ORDER BY landed_at)
