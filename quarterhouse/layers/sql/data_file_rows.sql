-- The lines of the data files under the names of their columns.
-- uses: flat_file_rows
SELECT
    edition,
    file_path,
    line_no,
    fields[list_position(names, 'series_id')] AS series_id,
    fields[list_position(names, 'year')] AS year,
    fields[list_position(names, 'period')] AS period,
    fields[list_position(names, 'value')] AS value,
    fields[list_position(names, 'footnote_codes')] AS footnote_codes
FROM flat_file_rows
WHERE file_kind = 'AllData'
