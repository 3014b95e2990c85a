-- uses: clean_records
SELECT nation_id, year, nation, population, response_id, fetched_at
FROM clean_records
WHERE response_id IS NOT NULL AND nation_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nation_id, year ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
