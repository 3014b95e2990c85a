-- uses: gold_best_year_per_series
SELECT * FROM gold_best_year_per_series
