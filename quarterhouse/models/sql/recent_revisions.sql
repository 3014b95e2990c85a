-- Each quarter from 2023 on with its first finite value, and whether its last one differs.
-- uses: quarterly_observations
SELECT
    series_id,
    year,
    period,
    first(value ORDER BY released_at, line_id) AS first_value,
    first_value <> last(value ORDER BY released_at, line_id) AS revised
FROM quarterly_observations
WHERE isfinite(value) AND year >= 2023
GROUP BY series_id, year, period
