-- Pairs of requests of one run and symbol whose inclusive windows overlap.
WITH r AS (SELECT DISTINCT request_id, run_id, symbol, date_from, date_to FROM api_pages)
SELECT a.run_id, a.symbol, a.request_id AS request_id_a, b.request_id AS request_id_b,
       greatest(a.date_from, b.date_from) AS overlap_from, least(a.date_to, b.date_to) AS overlap_to
FROM r a JOIN r b ON a.run_id = b.run_id AND a.symbol = b.symbol AND a.request_id < b.request_id
WHERE greatest(a.date_from, b.date_from) <= least(a.date_to, b.date_to)
