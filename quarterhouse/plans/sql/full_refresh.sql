-- uses: bronze_population, silver_observations, silver_series, silver_lookups, silver_population
-- uses: gold_population_stats, gold_best_year_per_series, gold_target_q1_population
WITH counts (table_name, row_count) AS (
    SELECT 'bronze_observations', count(*) FROM raw_observations
    UNION ALL SELECT 'bronze_series', count(*) FROM raw_series
    UNION ALL SELECT 'bronze_sectors', count(*) FROM raw_sectors
    UNION ALL SELECT 'bronze_measures', count(*) FROM raw_measures
    UNION ALL SELECT 'bronze_population', count(*) FROM bronze_population
    UNION ALL SELECT 'silver_observations', count(*) FROM silver_observations
    UNION ALL SELECT 'silver_series', count(*) FROM silver_series
    UNION ALL SELECT 'silver_sectors', count(*) FROM silver_lookups WHERE lookup_kind = 'sector'
    UNION ALL SELECT 'silver_measures', count(*) FROM silver_lookups WHERE lookup_kind = 'measure'
    UNION ALL SELECT 'silver_population', count(*) FROM silver_population
    UNION ALL SELECT 'gold_population_stats', count(*) FROM gold_population_stats
    UNION ALL SELECT 'gold_best_year_per_series', count(*) FROM gold_best_year_per_series
    UNION ALL SELECT 'gold_target_q1_population', count(*) FROM gold_target_q1_population
)
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count FROM counts
UNION ALL
SELECT table_name || '_sql', 'gold', row_count FROM counts WHERE starts_with(table_name, 'gold')
