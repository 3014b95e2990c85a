-- uses: files_before_sync, listed_files, checked_responses
WITH RECURSIVE runs (run_no, until) AS (VALUES (1, TIMESTAMP '2025-04-15'), (2, 'infinity'), (3, 'infinity')),
visits AS (
    SELECT DISTINCT ON (run_no, folder) run_no, listing_id
    FROM listing_pages JOIN runs ON fetched_at < until
    ORDER BY fetched_at DESC, listing_id DESC
),
last_attempts AS (SELECT DISTINCT ON (listing_id, file_path) * FROM checked_responses ORDER BY response_id DESC),
items AS (
    SELECT run_no, 'directory' AS source, file_path, if(probed, declared, NULL) AS declared,
        if(probed AND answered, body, NULL) AS body
    FROM listed_files JOIN visits USING (listing_id) LEFT JOIN last_attempts USING (listing_id, file_path)
    UNION ALL (
        SELECT DISTINCT ON (run_no, file_path) run_no, 'population', file_path, NULL, if(http_status < 400, body, NULL)
        FROM population_responses JOIN runs ON fetched_at < until
        ORDER BY fetched_at DESC, response_id DESC
    )
),
states AS (
    SELECT 0 AS run_no, source, file_path, NULL::VARCHAR AS status, content
    FROM (SELECT DISTINCT source, file_path FROM items)
    LEFT JOIN files_before_sync USING (source, file_path)
    UNION ALL
    SELECT
        s.run_no + 1,
        s.source,
        s.file_path,
        CASE
            WHEN i.run_no IS NULL THEN NULL
            WHEN declared = strlen(content) OR s.source = 'population' AND body = content THEN 'SKIPPED'
            WHEN body IS NULL THEN 'FAILED'
            ELSE 'DOWNLOADED'
        END AS outcome,
        if(outcome = 'DOWNLOADED', body, content)
    FROM states AS s
    LEFT JOIN items AS i ON i.run_no = s.run_no + 1 AND i.source = s.source AND i.file_path = s.file_path
    WHERE s.run_no < 3
)
SELECT * EXCLUDE (content), strlen(content) AS size_bytes, md5(content) AS md5 FROM states WHERE status IS NOT NULL
