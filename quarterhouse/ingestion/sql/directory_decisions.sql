-- The status of each file in its folder's newest listing, with the body that was offered.
-- uses: listed_files, checked_responses
WITH newest AS (SELECT DISTINCT ON (folder) listing_id FROM listing_pages ORDER BY fetched_at DESC, listing_id DESC),
last_attempts AS (SELECT DISTINCT ON (listing_id, file_path) * FROM checked_responses ORDER BY response_id DESC)
SELECT
    file_path,
    listing_id,
    CASE
        WHEN probed AND declared = strlen(content) THEN 'SKIPPED'
        WHEN probed AND answered THEN 'DOWNLOADED'
        ELSE 'FAILED'
    END AS status,
    response_id,
    body
FROM listed_files
JOIN newest USING (listing_id)
LEFT JOIN last_attempts USING (listing_id, file_path)
LEFT JOIN landed_files USING (file_path)
