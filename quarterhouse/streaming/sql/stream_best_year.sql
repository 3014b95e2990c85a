-- uses: current_years
SELECT DISTINCT ON (series_id) * FROM current_years ORDER BY round(total_value, 6) DESC, year
