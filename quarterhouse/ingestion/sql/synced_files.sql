-- The files of both sources after the sync.
-- uses: files_before_sync, directory_decisions, population_sync
WITH downloads AS (
    SELECT 'directory' AS source, file_path, body FROM directory_decisions WHERE status = 'DOWNLOADED'
    UNION ALL
    SELECT 'population', file_path, last(body ORDER BY fetched_at, response_id)
    FROM population_responses
    JOIN population_sync USING (response_id, file_path)
    WHERE status = 'DOWNLOADED'
    GROUP BY file_path
)
SELECT
    source,
    file_path,
    CASE WHEN content IS NULL THEN 'ADDED' WHEN body IS NULL THEN 'KEPT' ELSE 'REPLACED' END AS action,
    coalesce(body, content) AS content
FROM files_before_sync
FULL JOIN downloads USING (source, file_path)
