-- uses: json_records
SELECT file_path, nation_id AS Nation_ID, nation AS Nation, year_text::DOUBLE AS Year, count_text::DOUBLE AS Population
FROM json_records
WHERE response_id IS NULL
