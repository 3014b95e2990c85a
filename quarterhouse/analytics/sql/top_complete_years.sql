-- uses: current_years
SELECT
    series_id,
    (row_number() OVER (PARTITION BY series_id ORDER BY round(total_value, 6) DESC, year))::INTEGER AS place,
    year,
    total_value
FROM current_years
WHERE quarter_count = 4
QUALIFY place <= 3
