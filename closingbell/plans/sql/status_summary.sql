-- Attempts, distinct pages and fetch times per (run_id, status).
SELECT run_id, status, count(*) AS attempts, count(DISTINCT (request_id, page_offset)) AS pages,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM api_pages GROUP BY run_id, status
