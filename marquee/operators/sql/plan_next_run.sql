-- Known films in the order to fetch them: never found first, then found longest ago; gone ones left out.
WITH known AS (
    SELECT id AS film_id FROM film_catalogue UNION SELECT id FROM film_raw
    UNION SELECT id FROM film_refreshes UNION SELECT film_id FROM fetch_requests
), answered AS (
    SELECT film_id, fetched_at, response_id, status_code = 200 AS found
    FROM api_responses
    WHERE endpoint = 'details'
      AND (status_code = 404 OR (status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END))
), latest AS (
    SELECT film_id, found FROM answered
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, response_id DESC) = 1
), found AS (
    SELECT film_id, max(fetched_at) AS last_found_at FROM answered WHERE found GROUP BY film_id
)
SELECT row_number() OVER (ORDER BY last_found_at NULLS FIRST, film_id) AS position, film_id, last_found_at
FROM known LEFT JOIN latest USING (film_id) LEFT JOIN found USING (film_id)
WHERE film_id IS NOT NULL AND coalesce(latest.found, true)
