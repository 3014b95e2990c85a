-- uses: clean_observations
SELECT
    year,
    count(*) AS row_count,
    count(DISTINCT series_id) AS series_count,
    max(landed_at) AS last_landed_at,
    year IN (2021, 2022) AS reloaded
FROM clean_observations
WHERE landed_at < DATE '2024-01-01' OR year IN (2021, 2022)
GROUP BY year
