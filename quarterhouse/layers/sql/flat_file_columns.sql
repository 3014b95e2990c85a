-- The header fields of the flat files.
-- uses: flat_file_lines
SELECT
    *,
    regexp_replace(regexp_replace(raw_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '[ ,;{}()\n\t=]', '_', 'g')
        AS storable_name
FROM (
    SELECT
        edition, file_path, file_kind, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS raw_name
    FROM flat_file_lines
    WHERE is_header
)
