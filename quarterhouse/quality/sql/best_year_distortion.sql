-- uses: gold_best_year_per_series, stream_best_year
SELECT
    series_id, g.year AS gold_year, g.total_value AS gold_total, c.year AS current_year, c.total_value AS current_total
FROM (SELECT DISTINCT series_id, year, total_value FROM gold_best_year_per_series) AS g
LEFT JOIN stream_best_year AS c USING (series_id)
WHERE g.year IS DISTINCT FROM c.year
