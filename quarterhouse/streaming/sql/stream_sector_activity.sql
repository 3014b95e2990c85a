-- uses: clean_observations, series_label_dimension
SELECT
    strftime(released_at, '%Y-%m') AS released_month,
    coalesce(industry, '(unknown)') AS industry,
    count(*) AS row_count,
    count(*) FILTER (landed_at > released_at + INTERVAL 24 HOURS) AS late_rows
FROM clean_observations
LEFT JOIN series_label_dimension USING (series_id)
GROUP BY ALL
