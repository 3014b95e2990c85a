-- uses: gold_target_q1_population
SELECT series_id, * EXCLUDE (series_id) FROM gold_target_q1_population
