WITH gaps AS (
    SELECT listing_id, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_order)) / 1e6 AS gap
    FROM file_responses
    WINDOW in_order AS (PARTITION BY listing_id ORDER BY fetched_at, response_id)
)
SELECT listing_id, count(*) AS requests, min(gap) AS shortest_gap_seconds, count(*) FILTER (gap < 0.5) AS hasty_requests
FROM gaps
GROUP BY listing_id
