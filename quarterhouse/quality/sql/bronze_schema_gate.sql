-- uses: landed_headers, newest_expected_columns
WITH versions AS (
    SELECT file_kind, schema_version, list(lower(column_name) ORDER BY column_no) AS names
    FROM expected_columns
    GROUP BY ALL
)
SELECT
    file_path,
    file_kind,
    matched_version,
    if(matched_version IS NULL, 'QUARANTINED', 'ACCEPTED') AS verdict,
    (
        SELECT coalesce(string_agg(DISTINCT lower(column_name), ',' ORDER BY lower(column_name)), '')
        FROM newest_expected_columns AS e
        WHERE e.file_kind = h.file_kind AND required AND NOT list_contains(h.names, lower(column_name))
    ) AS missing_required
FROM landed_headers AS h
LEFT JOIN (SELECT file_kind, names, max(schema_version) AS matched_version FROM versions GROUP BY ALL)
    USING (file_kind, names)
