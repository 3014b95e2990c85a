-- uses: flat_file_rows
SELECT file_path, file_kind AS lookup_kind, fields[1] AS code, CASE WHEN len(names) > 1 THEN fields[2] END AS label
FROM flat_file_rows
WHERE edition = 'landed' AND file_kind IN ('sector', 'measure')
