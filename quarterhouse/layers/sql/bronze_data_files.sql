-- uses: data_file_rows
SELECT * EXCLUDE (edition, line_no) FROM data_file_rows WHERE edition = 'landed'
