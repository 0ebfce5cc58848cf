-- Records of every attempt with a data array, typed under the record schema.
WITH recs AS (
  SELECT page_id, request_id, page_offset, attempt, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS position
  FROM (SELECT *, json_extract(jb, '$.data[*]') AS l FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages) WHERE (status = 200 AND json_valid(body) AND json_type(jb) = 'OBJECT' AND coalesce(json_type(jb, '$.data') = 'ARRAY', false))) s),
typed AS (
  SELECT page_id, request_id, page_offset, attempt, position::INTEGER AS position, rec ->> '$.date' AS date, rec ->> '$.symbol' AS symbol,
         CASE WHEN json_type(rec, '$.open') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.open' AS DOUBLE) END AS open, CASE WHEN json_type(rec, '$.high') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.high' AS DOUBLE) END AS high,
         CASE WHEN json_type(rec, '$.low') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.low' AS DOUBLE) END AS low, CASE WHEN json_type(rec, '$.close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.close' AS DOUBLE) END AS close,
         CASE WHEN json_type(rec, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.volume' AS DOUBLE) END AS volume, CASE WHEN json_type(rec, '$.adj_close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec ->> '$.adj_close' AS DOUBLE) END AS adj_close,
         (coalesce(json_type(rec, '$.open'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
          AND coalesce(json_type(rec, '$.high'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
          AND coalesce(json_type(rec, '$.low'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
          AND coalesce(json_type(rec, '$.close'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
          AND coalesce(json_type(rec, '$.volume'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
          AND coalesce(json_type(rec, '$.adj_close'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
          AND (coalesce(json_type(rec, '$.date'), 'NULL') = 'NULL'
               OR (json_type(rec, '$.date') = 'VARCHAR' AND (CASE WHEN regexp_full_match(rec ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rec ->> '$.date', '%Y-%m-%d')::TIMESTAMPTZ
     WHEN regexp_full_match(rec ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{4}|Z)')
          AND try_strptime(substr(rec ->> '$.date', 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
     THEN try_strptime(replace(rec ->> '$.date', 'Z', '+0000'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S.%n%z'])::TIMESTAMPTZ END) IS NOT NULL))) AS well_typed
  FROM recs)
SELECT page_id, position, date, symbol, open, high, low, close, volume, adj_close FROM typed
