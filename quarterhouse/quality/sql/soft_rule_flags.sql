-- uses: clean_observations, silver_series
SELECT
    line_id,
    series_id,
    year,
    period,
    value,
    series_id = '' AS blank_series_id,
    coalesce(period, '') NOT IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') AS odd_period,
    year < 1900 OR year > year(released_at) AS odd_year,
    NOT isfinite(value) AS non_finite_value,
    series_id NOT IN (SELECT series_id FROM silver_series) AS unknown_series
FROM clean_observations
