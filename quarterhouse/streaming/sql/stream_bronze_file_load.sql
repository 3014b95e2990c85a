-- uses: data_file_rows
SELECT * EXCLUDE (edition) FROM data_file_rows WHERE edition = 'landed'
