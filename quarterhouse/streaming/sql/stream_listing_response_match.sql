SELECT
    l.listing_id,
    folder,
    count(response_id) AS response_count,
    count(DISTINCT file_path) AS file_count,
    count(*) FILTER (head_status = 429 OR get_status = 429) AS throttled_count,
    max(r.fetched_at) AS last_response_at
FROM listing_pages AS l
LEFT JOIN file_responses AS r
    ON r.listing_id = l.listing_id AND r.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 10 MINUTES
GROUP BY ALL
