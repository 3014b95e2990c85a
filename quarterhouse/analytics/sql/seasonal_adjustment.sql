-- uses: current_quarters, series_entries
WITH trends AS (
    SELECT
        *,
        list(value) OVER (PARTITION BY series_id ORDER BY quarter_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS near,
        (near[1] + 2 * near[2] + 2 * near[3] + 2 * near[4] + near[5]) / 8 AS trend
    FROM current_quarters
    WHERE series_id IN (SELECT series_id FROM series_entries WHERE seasonal = 'U')
),
effects AS (SELECT series_id, period, avg(value - trend) AS effect FROM trends WHERE trend IS NOT NULL GROUP BY ALL),
parts AS (
    SELECT series_id, period, effect - avg(effect) OVER (PARTITION BY series_id) AS seasonal_part
    FROM effects
    QUALIFY count(*) OVER (PARTITION BY series_id) = 4
)
SELECT series_id, year, period, value, trend, seasonal_part, value - seasonal_part AS adjusted
FROM trends
LEFT JOIN parts USING (series_id, period)
