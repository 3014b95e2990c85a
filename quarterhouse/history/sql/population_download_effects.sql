-- uses: clean_records
WITH bodies AS (
    SELECT file_path, body FROM population_documents
    UNION ALL BY NAME
    SELECT file_path, body, response_id, fetched_at FROM population_responses WHERE http_status < 400 AND body NOT NULL
),
contents AS (
    SELECT file_path, response_id, list_sort(list([nation_id, nation, year::TEXT, population::TEXT])) AS records
    FROM clean_records
    GROUP BY ALL
),
replacements AS (
    SELECT b.response_id, b.file_path, records, lag(records) OVER in_time AS earlier
    FROM bodies AS b
    LEFT JOIN contents AS c ON c.file_path = b.file_path AND c.response_id IS NOT DISTINCT FROM b.response_id
    WINDOW in_time AS (PARTITION BY b.file_path ORDER BY fetched_at NULLS FIRST, b.response_id)
    QUALIFY body <> lag(body) OVER in_time
)
SELECT
    response_id,
    file_path,
    coalesce(len(earlier), 0) AS records_before,
    coalesce(len(records), 0) AS records_after,
    CASE WHEN records IS NOT DISTINCT FROM earlier THEN 'NONE' WHEN records IS NULL THEN 'ALL_LOST' ELSE 'CHANGED' END
        AS effect
FROM replacements
