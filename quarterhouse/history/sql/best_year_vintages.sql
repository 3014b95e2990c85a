-- uses: quarterly_observations
WITH known AS (
    SELECT *
    FROM (SELECT *, unnest([2022, 2023, 2024, 2025]) AS vintage FROM quarterly_observations)
    WHERE year(landed_at) < vintage
    QUALIFY row_number() OVER (PARTITION BY vintage, series_id, quarter_no ORDER BY released_at DESC, line_id DESC) = 1
)
SELECT vintage, series_id, year, sum(value) AS total_value, count(*)::INTEGER AS quarter_count
FROM known
WHERE isfinite(value)
GROUP BY vintage, series_id, year
QUALIFY row_number() OVER (PARTITION BY vintage, series_id ORDER BY round(total_value, 6) DESC, year) = 1
