-- Distinct status-200 attempts whose body is not a JSON object.
SELECT DISTINCT response_id, request_id, film_id, endpoint, attempt, fetched_at,
       CAST(coalesce(length(body), 0) AS INTEGER) AS body_chars
FROM api_responses
WHERE status_code = 200
  AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false)
