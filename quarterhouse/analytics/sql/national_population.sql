-- The greatest count of each year in the national document.
-- uses: silver_population
SELECT year, max(population) AS population
FROM silver_population
WHERE file_path = 'population/population_data.json'
GROUP BY ALL
