-- uses: flat_file_rows, flat_file_columns
SELECT file_path, line_no, c.column_no, storable_name AS column_name, fields[c.column_no] AS field_value
FROM flat_file_columns AS c
ANTI JOIN expected_columns AS e ON e.file_kind = c.file_kind AND lower(e.column_name) = lower(storable_name)
JOIN flat_file_rows USING (edition, file_path)
WHERE edition = 'landed' AND field_value IS NOT NULL
