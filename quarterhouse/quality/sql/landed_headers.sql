-- Every landed flat file with its storable names in lower case; none if it has no header.
-- uses: header_name_sanitizing
SELECT file_path, regexp_extract(file_path, '\.([^.]*)$', 1) AS file_kind, coalesce(names, []) AS names
FROM landed_files
LEFT JOIN (
    SELECT file_path, list(lower(storable_name) ORDER BY column_no) AS names FROM header_name_sanitizing GROUP BY ALL
) USING (file_path)
WHERE file_kind IN ('AllData', 'series', 'sector', 'measure')
