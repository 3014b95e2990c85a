-- The latest release of every quarter, as far as it is finite.
-- uses: quarterly_observations
SELECT series_id, year, period, value, quarter_no
FROM quarterly_observations
QUALIFY row_number() OVER (PARTITION BY series_id, quarter_no ORDER BY released_at DESC, line_id DESC) = 1
    AND isfinite(value)
