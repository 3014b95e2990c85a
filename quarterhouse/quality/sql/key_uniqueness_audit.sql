-- uses: silver_observations, silver_series, silver_lookups, silver_population
WITH keyed (dataset, key_rows, contents) AS (
    SELECT 'observations', count(*), count(DISTINCT value) FROM silver_observations GROUP BY series_id, year, period
    UNION ALL
    SELECT 'series', count(*), count(DISTINCT [sector_code, measure_code]) FROM silver_series GROUP BY series_id
    UNION ALL
    SELECT lookup_kind || 's', count(*), count(DISTINCT [label]) FROM silver_lookups GROUP BY lookup_kind, code
    UNION ALL
    SELECT 'population', count(*), count(DISTINCT population) FROM silver_population GROUP BY nation_id, year
)
SELECT
    dataset,
    coalesce(sum(key_rows), 0)::BIGINT AS row_count,
    count(key_rows) AS key_count,
    count(*) FILTER (key_rows > 1) AS repeated_keys,
    count(*) FILTER (contents > 1) AS conflicting_keys,
    coalesce(max(key_rows), 0) AS max_rows_per_key
FROM unnest(['observations', 'series', 'sectors', 'measures', 'population']) AS datasets (dataset)
LEFT JOIN keyed USING (dataset)
GROUP BY dataset
