-- Records each api_pages attempt delivered.
SELECT page_id, status, CASE WHEN (status = 200 AND json_valid(body) AND json_type(jb) = 'OBJECT' AND coalesce(json_type(jb, '$.data') = 'ARRAY', false)) THEN json_array_length(jb, '$.data') ELSE 0 END::BIGINT AS record_count
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages)
