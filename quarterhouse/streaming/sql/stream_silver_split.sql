-- uses: typed_observations
SELECT
    strftime(landed_at, '%Y-%m') AS landed_month,
    CASE
        WHEN series_id IS NULL THEN 'null_series_id'
        WHEN year_read IS NULL THEN 'bad_year'
        WHEN value_read IS NULL THEN 'bad_value'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count
FROM typed_observations
GROUP BY ALL
