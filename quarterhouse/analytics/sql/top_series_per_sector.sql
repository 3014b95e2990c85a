-- uses: current_years, series_entries
SELECT sector_code, duration_code, year, (row_number() OVER contest)::INTEGER AS place, series_id, total_value
FROM current_years
JOIN series_entries USING (series_id)
WHERE quarter_count = 4 AND sector_code IS NOT NULL AND duration_code IS NOT NULL
WINDOW contest AS (PARTITION BY sector_code, duration_code, year ORDER BY round(total_value, 6) DESC, series_id)
QUALIFY place <= 5
