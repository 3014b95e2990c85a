-- uses: silver_population
SELECT
    nation_id,
    count(year) AS record_count,
    count(DISTINCT year) AS year_count,
    avg(population) AS mean_population,
    stddev_samp(population) AS stddev_population
FROM (SELECT DISTINCT nation_id FROM silver_population WHERE nation_id IS NOT NULL)
LEFT JOIN (FROM silver_population WHERE year BETWEEN 2013 AND 2018) USING (nation_id)
GROUP BY ALL
