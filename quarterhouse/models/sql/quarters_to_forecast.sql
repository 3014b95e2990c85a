-- The quarters from 2015 to 2025 that follow a complete year, with the last known value and their own.
-- uses: current_quarters
WITH cases AS (
    SELECT series_id, (year::BIGINT + 1) AS year, period, arg_max(value, period) OVER whole_year AS baseline
    FROM current_quarters
    WINDOW whole_year AS (PARTITION BY series_id, current_quarters.year)
    QUALIFY count(*) OVER whole_year = 4
)
SELECT series_id, year::INTEGER AS year, period, baseline, value AS actual
FROM cases
LEFT JOIN current_quarters USING (series_id, year, period)
WHERE year BETWEEN 2015 AND 2025
