-- uses: request_attempts
WITH numbered AS (
    SELECT *, sum(succeeded::INTEGER) OVER in_order AS successes, lead(fetched_at) OVER in_order AS next_at
    FROM request_attempts
    WINDOW in_order AS (PARTITION BY source, target ORDER BY fetched_at, id)
)
SELECT
    source,
    first(id ORDER BY fetched_at, id) AS first_id,
    target,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS failures,
    last(next_at ORDER BY fetched_at, id) AS recovered_at
FROM numbered
WHERE NOT succeeded
GROUP BY source, target, successes
HAVING count(*) >= 3
