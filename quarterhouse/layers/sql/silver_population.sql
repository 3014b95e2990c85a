-- uses: clean_records
SELECT file_path, nation_id, nation, year, population FROM clean_records WHERE response_id IS NULL
