-- uses: folder_best_years, data_file_observations, loaded_files, clean_records, payload_contract_validation
WITH accepted AS (
    SELECT file_path, last(response_id ORDER BY fetched_at, response_id) AS landed_id
    FROM population_responses
    JOIN payload_contract_validation USING (response_id, file_path)
    WHERE verdict = 'OK'
    GROUP BY ALL
),
counts AS (
    SELECT file_path AS document, year, population
    FROM clean_records
    LEFT JOIN accepted USING (file_path)
    WHERE response_id IS NOT DISTINCT FROM landed_id
)
SELECT 'best_year' AS gold_table, * EXCLUDE (edition) FROM folder_best_years WHERE edition = 'guarded'
UNION ALL BY NAME
SELECT
    'target_q1' AS gold_table, regexp_replace(file_path, '/?[^/]*$', '') AS folder, series_id, o.year, period, value,
    trim(footnote_codes, ' ') AS footnote_codes, population
FROM data_file_observations AS o
JOIN loaded_files USING (edition, file_path)
LEFT JOIN counts ON counts.year = o.year AND document = 'population/population_data.json'
WHERE edition = 'guarded' AND series_id = 'PRS30006032' AND period = 'Q01'
UNION ALL BY NAME
SELECT 'population_stats' AS gold_table, avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM counts
WHERE year BETWEEN 2013 AND 2018
