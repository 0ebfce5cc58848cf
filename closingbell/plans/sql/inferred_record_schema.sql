-- Columns and types of the table that holds all delivered records.
WITH recs AS (
  SELECT page_id, request_id, page_offset, attempt, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS position
  FROM (SELECT *, json_extract(jb, '$.data[*]') AS l FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages) WHERE (status = 200 AND json_valid(body) AND json_type(jb) = 'OBJECT' AND coalesce(json_type(jb, '$.data') = 'ARRAY', false))) s),
kv AS (SELECT unnest(json_keys(rec)) AS key_name, rec FROM recs WHERE json_type(rec) = 'OBJECT'),
t AS (
  SELECT key_name, json_type(rec, '$."' || key_name || '"') AS jt FROM kv)
SELECT key_name AS column_name,
       CASE WHEN count(*) FILTER (WHERE jt <> 'NULL') = 0 THEN 'string'
            WHEN bool_and(jt IN ('NULL', 'UBIGINT', 'BIGINT')) THEN 'bigint'
            WHEN bool_and(jt IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(jt IN ('NULL', 'BOOLEAN')) THEN 'boolean' ELSE 'string' END AS data_type
FROM t GROUP BY key_name
