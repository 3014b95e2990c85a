-- uses: current_quarters, national_population
SELECT
    series_id,
    q.year,
    value,
    n.year AS population_year,
    population,
    if(population > 0, value / (population / 1e6), NULL) AS value_per_million
FROM current_quarters AS q
ASOF LEFT JOIN national_population AS n ON q.year >= n.year
WHERE period = 'Q01'
