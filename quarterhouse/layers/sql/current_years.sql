-- The sum and the number of the current quarters per series and year.
-- uses: current_quarters
SELECT series_id, year, sum(value) AS total_value, count(*)::INTEGER AS quarter_count
FROM current_quarters
GROUP BY ALL
