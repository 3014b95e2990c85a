-- uses: gold_population_stats
SELECT * FROM gold_population_stats
