-- Every raw observation with its year and value read as numbers; null where they are unreadable.
SELECT
    *,
    TRY_CAST(regexp_extract(year, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS year_read,
    TRY_CAST(
        regexp_extract(value, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)[\s\v]*$', 1)
        AS DOUBLE
    ) AS value_read,
    series_id IS NOT NULL AND year_read IS NOT NULL AND value_read IS NOT NULL AS passed
FROM raw_observations
