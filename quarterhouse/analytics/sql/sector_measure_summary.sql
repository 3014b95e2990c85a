-- uses: current_quarters, series_entries
SELECT
    duration_code,
    year,
    ['sector_measure', 'sector', 'measure', 'all'][grouping(e.sector_code, e.measure_code) + 1] AS grain,
    coalesce(e.sector_code, 'ALL') AS sector_code,
    coalesce(e.measure_code, 'ALL') AS measure_code,
    count(DISTINCT series_id) AS series_count,
    count(*) AS value_count,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM current_quarters
JOIN series_entries AS e USING (series_id)
WHERE e.sector_code IS NOT NULL AND e.measure_code IS NOT NULL AND duration_code IS NOT NULL
GROUP BY duration_code, year, CUBE (e.sector_code, e.measure_code)
