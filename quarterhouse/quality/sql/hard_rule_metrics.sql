-- uses: typed_observations, bronze_population
SELECT
    dataset,
    rule,
    checked_rows,
    checked_rows - passed_rows AS failed_rows,
    failed_rows / nullif(checked_rows, 0) AS failure_rate,
    failed_rows * 100 > checked_rows AS alert
FROM (
    SELECT 'observations', 'null_series_id', count(*), count(series_id) FROM typed_observations
    UNION ALL
    SELECT 'observations', 'bad_year', count(*), count(year_read) FROM typed_observations
    UNION ALL
    SELECT 'observations', 'bad_value', count(*), count(value_read) FROM typed_observations
    UNION ALL
    SELECT 'series', 'null_series_id', count(*), count(series_id) FROM raw_series
    UNION ALL
    SELECT 'population', 'bad_year', count(*), count(TRY_CAST(trunc(Year) AS INTEGER)) FROM bronze_population
    UNION ALL
    SELECT 'population', 'bad_population', count(*), count(TRY_CAST(trunc(Population) AS BIGINT)) FROM bronze_population
) AS counts (dataset, rule, checked_rows, passed_rows)
