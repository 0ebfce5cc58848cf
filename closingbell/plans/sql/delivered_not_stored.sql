-- The last delivered record of each bar, where no stored row has the same values.
WITH recs AS (
  SELECT page_id, request_id, page_offset, attempt, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS position
  FROM (SELECT *, json_extract(jb, '$.data[*]') AS l FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages) WHERE (status = 200 AND json_valid(body) AND json_type(jb) = 'OBJECT' AND coalesce(json_type(jb, '$.data') = 'ARRAY', false))) s),
dated AS (
  SELECT page_id, position, rec ->> '$.symbol' AS symbol, rec ->> '$.date' AS date,
         CASE WHEN json_type(rec, '$.open') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.open' AS DOUBLE) END AS open,
         CASE WHEN json_type(rec, '$.high') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.high' AS DOUBLE) END AS high,
         CASE WHEN json_type(rec, '$.low') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.low' AS DOUBLE) END AS low,
         CASE WHEN json_type(rec, '$.close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.close' AS DOUBLE) END AS close,
         CASE WHEN json_type(rec, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.volume' AS DOUBLE) END AS volume,
         CASE WHEN json_type(rec, '$.adj_close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.adj_close' AS DOUBLE) END AS adj_close
  FROM recs WHERE json_type(rec, '$.symbol') = 'VARCHAR' AND json_type(rec, '$.date') = 'VARCHAR'),
keyed AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(date, 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END AS date) FROM dated),
last AS (
  SELECT k.* FROM keyed k JOIN api_pages p USING (page_id) WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, k.symbol ORDER BY p.fetched_at DESC NULLS LAST, k.page_id DESC, position DESC) = 1),
compared AS (
  SELECT l.*, count(b.symbol) OVER k AS stored_rows,
         max(b.symbol IS NOT NULL AND l.open IS NOT DISTINCT FROM CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AND l.high IS NOT DISTINCT FROM CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AND l.low IS NOT DISTINCT FROM CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AND l.close IS NOT DISTINCT FROM CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AND l.volume IS NOT DISTINCT FROM CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AND l.adj_close IS NOT DISTINCT FROM CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END) OVER k AS confirmed
  FROM last l LEFT JOIN eod_bars b ON b.date = l.date AND b.symbol = l.symbol WINDOW k AS (PARTITION BY l.date, l.symbol))
SELECT DISTINCT date, symbol, CASE WHEN stored_rows = 0 THEN 'absent' ELSE 'different' END AS outcome, stored_rows, page_id, open, high, low, close, volume, adj_close
FROM compared WHERE NOT confirmed
