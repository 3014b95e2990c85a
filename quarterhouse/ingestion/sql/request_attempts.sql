-- The three request logs as one.
SELECT *, coalesce(code < 400, false) AND content IS NOT NULL AS succeeded
FROM (
    SELECT 'listing', folder, listing_id, fetched_at, http_status, html FROM listing_pages
    UNION ALL
    SELECT 'file', file_path, response_id, fetched_at, get_status, body FROM file_responses
    UNION ALL
    SELECT 'population', file_path, response_id, fetched_at, http_status, body FROM population_responses
) AS logs (source, target, id, fetched_at, code, content)
