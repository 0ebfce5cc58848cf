-- Keys found in records of attempts with a data array, with JSON value types.
WITH recs AS (
  SELECT page_id, request_id, page_offset, attempt, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS position
  FROM (SELECT *, json_extract(jb, '$.data[*]') AS l FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages) WHERE (status = 200 AND json_valid(body) AND json_type(jb) = 'OBJECT' AND coalesce(json_type(jb, '$.data') = 'ARRAY', false))) s),
kv AS (SELECT unnest(json_keys(rec)) AS key_name, rec FROM recs WHERE json_type(rec) = 'OBJECT'),
t AS (
  SELECT key_name, json_type(rec, '$."' || key_name || '"') AS jt FROM kv)
SELECT key_name, count(*) AS records, count(*) FILTER (WHERE jt = 'NULL') AS null_records,
       coalesce(array_to_string(list_sort(list_distinct(list(
         CASE jt WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                 WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'float' WHEN 'UBIGINT' THEN 'integer'
                 WHEN 'BIGINT' THEN 'integer' END))), ','), '') AS value_types
FROM t GROUP BY key_name
