-- uses: landed_headers, newest_expected_columns
WITH candidates AS (
    SELECT file_kind, column_name, bool_or(expected) AS expected
    FROM (
        SELECT file_kind, lower(column_name) AS column_name, true AS expected FROM newest_expected_columns
        UNION ALL
        SELECT file_kind, unnest(names), false FROM landed_headers
    )
    WHERE file_kind IN ('AllData', 'series', 'sector', 'measure')
    GROUP BY ALL
)
SELECT
    file_kind,
    column_name,
    count(file_path) FILTER (list_contains(names, column_name)) AS files_with,
    count(file_path) - files_with AS files_without,
    CASE WHEN NOT expected THEN 'UNEXPECTED' WHEN files_without > 0 THEN 'MISSING' ELSE 'OK' END AS status
FROM candidates
LEFT JOIN landed_headers USING (file_kind)
GROUP BY file_kind, column_name, expected
