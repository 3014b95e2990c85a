-- uses: flat_file_rows
SELECT
    file_path,
    line_no,
    len(names)::INTEGER AS expected_fields,
    len(fields)::INTEGER AS found_fields,
    if(found_fields < expected_fields, 'SHORT', 'LONG') AS fault,
    line AS line_text
FROM flat_file_rows
WHERE edition = 'landed' AND found_fields <> expected_fields
