-- eod_bars with usable raw_eod landings upserted by exact (date, symbol); the latest landing wins.
WITH usable AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(date, 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END AS ts, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume, adj_close, landed_at, batch_id
  FROM raw_eod),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts, symbol ORDER BY landed_at DESC, batch_id DESC,
            close DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
            low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM usable WHERE ts IS NOT NULL AND symbol IS NOT NULL),
latest AS (SELECT ts AS date, symbol, open, high, low, close, volume, adj_close FROM ranked WHERE rn = 1)
SELECT * FROM eod_bars b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.date = b.date AND l.symbol = b.symbol)
UNION ALL SELECT * FROM latest
