-- uses: typed_observations
WITH arrivals AS (
    SELECT
        delivery_id,
        released_at < max(released_at)
            OVER (PARTITION BY trim(series_id, ' '), year_read, trim(period, ' ') ORDER BY landed_at, line_id)
            AS outdated
    FROM typed_observations
    WHERE passed AND period IS NOT NULL
)
SELECT delivery_id, count(*) AS clean_rows, count(*) FILTER (outdated) AS outdated_rows
FROM arrivals
GROUP BY delivery_id
HAVING outdated_rows > 0
