-- All finite quarterly values of each measure and unit in ascending order, to check ranks against.
-- uses: quarterly_observations, series_entries
SELECT measure_code, duration_code, list(value ORDER BY value) AS sorted_values
FROM quarterly_observations
JOIN series_entries USING (series_id)
WHERE isfinite(value) AND measure_code IS NOT NULL AND duration_code IS NOT NULL
GROUP BY measure_code, duration_code
