-- The rows and the distinct series per month of landing, per year and overall.
SELECT span, count(*) AS row_count, count(DISTINCT trim(series_id, ' ')) AS series_count
FROM (
    SELECT series_id, unnest([strftime(landed_at, '%Y-%m'), strftime(landed_at, '%Y'), 'all']) AS span
    FROM raw_observations
    WHERE series_id IS NOT NULL
)
GROUP BY span
