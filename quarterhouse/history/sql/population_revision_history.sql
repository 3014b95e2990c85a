-- uses: clean_records
WITH counts AS (
    SELECT nation_id, year, fetched_at, response_id, arg_max(population, record_no) AS population
    FROM clean_records
    WHERE response_id IS NOT NULL AND nation_id IS NOT NULL
    GROUP BY ALL
),
openings AS (
    SELECT * FROM counts
    QUALIFY population IS DISTINCT FROM lag(population)
        OVER (PARTITION BY nation_id, year ORDER BY fetched_at, response_id)
)
SELECT
    nation_id,
    year,
    (row_number() OVER in_time)::INTEGER AS version_no,
    population,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY nation_id, year ORDER BY fetched_at, response_id)
