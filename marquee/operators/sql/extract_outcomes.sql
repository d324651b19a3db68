-- Requests of each extraction run by outcome.
WITH r AS (
  SELECT DISTINCT response_id, request_id, endpoint, attempt, status_code,
         status_code = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS ok
  FROM api_responses),
e AS (
  SELECT request_id, endpoint,
         CASE WHEN bool_or(ok) THEN 'found' WHEN bool_or(status_code = 404) THEN 'not_found'
              WHEN count(DISTINCT attempt) >= 4 THEN 'failed' ELSE 'pending' END AS outcome,
         max(attempt) AS attempts_made
  FROM r GROUP BY 1, 2),
q AS (
  SELECT f.request_id, f.run_id, f.position, f.film_id,
         coalesce(d.outcome, 'pending') AS d, coalesce(c.outcome, 'pending') AS c,
         coalesce(d.attempts_made, 0) AS d_made, coalesce(c.attempts_made, 0) AS c_made
  FROM fetch_requests f
  LEFT JOIN e d ON d.request_id = f.request_id AND d.endpoint = 'details'
  LEFT JOIN e c ON c.request_id = f.request_id AND c.endpoint = 'credits')
SELECT run_id,
       CASE WHEN d = 'not_found' THEN 'not_found'
            WHEN d = 'failed' OR (d = 'found' AND c = 'failed') THEN 'failed'
            WHEN d = 'pending' OR (d = 'found' AND c = 'pending') THEN 'pending'
            ELSE 'extracted' END AS outcome,
       count(*) AS requests
FROM q GROUP BY 1, 2
