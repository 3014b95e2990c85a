-- uses: directory_decisions
SELECT
    file_path,
    listing_id,
    CASE
        WHEN get_status < 400 AND body = content THEN 'SKIPPED'
        WHEN get_status < 400 AND body IS NOT NULL THEN 'DOWNLOADED'
        ELSE 'FAILED'
    END AS status
FROM directory_decisions
LEFT JOIN (SELECT response_id, get_status FROM file_responses) USING (response_id)
LEFT JOIN landed_files USING (file_path)
