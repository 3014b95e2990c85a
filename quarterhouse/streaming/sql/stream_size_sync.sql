-- uses: checked_responses
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY fetched_at, response_id) AS turn FROM checked_responses
),
states (file_path, turn, status, content) AS (
    SELECT DISTINCT file_path, 0::BIGINT, '', content FROM file_responses LEFT JOIN landed_files USING (file_path)
    UNION ALL
    SELECT
        n.file_path,
        n.turn,
        CASE
            WHEN probed AND declared = strlen(content) THEN 'SKIPPED'
            WHEN probed AND answered THEN 'DOWNLOADED'
            ELSE 'FAILED'
        END AS outcome,
        if(outcome = 'DOWNLOADED', body, content)
    FROM states AS s
    JOIN numbered AS n ON n.file_path = s.file_path AND n.turn = s.turn + 1
)
SELECT
    file_path,
    count(*) FILTER (status = 'SKIPPED') AS skipped,
    count(*) FILTER (status = 'DOWNLOADED') AS downloaded,
    count(*) FILTER (status = 'FAILED') AS failed,
    strlen(last(content ORDER BY turn)) AS size_bytes,
    md5(last(content ORDER BY turn)) AS md5
FROM states
GROUP BY file_path
