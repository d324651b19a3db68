-- Per endpoint and status: distinct attempts, first tries, retries, latency.
WITH a AS (SELECT DISTINCT response_id, endpoint, status_code, attempt, elapsed_ms FROM api_responses)
SELECT endpoint, status_code, count(*) AS attempts, count(*) FILTER (WHERE attempt = 1) AS first_attempts,
       count(*) FILTER (WHERE attempt > 1) AS retries, avg(elapsed_ms) AS mean_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms
FROM a GROUP BY 1, 2
