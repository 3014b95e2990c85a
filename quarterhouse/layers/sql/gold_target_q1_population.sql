-- uses: silver_observations, silver_population
SELECT o.year, series_id, period, value, footnote_codes, population
FROM silver_observations AS o
LEFT JOIN silver_population AS p ON p.year = o.year AND p.file_path = 'population/population_data.json'
WHERE series_id = 'PRS30006032' AND period = 'Q01'
