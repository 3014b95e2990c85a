-- The lines after each header, with the header's storable names in lower case.
-- uses: flat_file_lines, flat_file_columns
SELECT * REPLACE ([nullif(field, '') FOR field IN fields] AS fields)
FROM flat_file_lines
JOIN (
    SELECT edition, file_path, list(lower(storable_name) ORDER BY column_no) AS names
    FROM flat_file_columns
    GROUP BY ALL
) USING (edition, file_path)
WHERE NOT is_header
