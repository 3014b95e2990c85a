-- uses: quarterly_observations
WITH totals AS (
    SELECT
        series_id,
        year,
        sum(value) FILTER (landed_at < DATE '2024-01-01') AS old_total,
        sum(value) AS total_value,
        max(max(landed_at)) OVER (PARTITION BY series_id) >= DATE '2024-01-01' AS touched
    FROM quarterly_observations
    GROUP BY series_id, year
),
earlier AS (
    SELECT DISTINCT ON (series_id) series_id, year AS old_year, old_total
    FROM totals
    WHERE old_total IS NOT NULL
    ORDER BY round(old_total, 6) DESC, year
)
SELECT
    series_id,
    old_year,
    earlier.old_total,
    year,
    total_value,
    CASE
        WHEN old_year IS NULL THEN 'NEW'
        WHEN old_year <> year THEN 'MOVED'
        WHEN touched THEN 'TOUCHED'
        ELSE 'UNTOUCHED'
    END AS change
FROM (SELECT DISTINCT ON (series_id) * FROM totals ORDER BY round(total_value, 6) DESC, year)
LEFT JOIN earlier USING (series_id)
