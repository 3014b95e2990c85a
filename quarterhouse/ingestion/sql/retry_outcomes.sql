-- uses: checked_responses
WITH requests AS (
    SELECT
        first(
            [code FOR code IN [head_status, get_status] IF code IN (429, 500, 502, 503, 504)][1] ORDER BY response_id
        ) AS first_status,
        last(answered ORDER BY response_id) AS arrived,
        count(*) AS attempts
    FROM checked_responses
    GROUP BY listing_id, file_path
)
SELECT
    first_status,
    count(*) AS requests,
    count(*) FILTER (attempts > 1) AS retried,
    count(*) FILTER (attempts > 1 AND arrived) AS recovered,
    max(attempts) AS most_attempts
FROM requests
WHERE first_status IS NOT NULL
GROUP BY first_status
