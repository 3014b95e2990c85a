-- uses: current_quarters, series_entries
WITH bases AS (
    SELECT series_id, avg(value) AS base_value FROM current_quarters WHERE year = 2017 GROUP BY ALL HAVING count(*) = 4
)
SELECT series_id, year, period, value, base_value, if(base_value >= 0.000001, 100 * value / base_value, NULL) AS rebased
FROM current_quarters
JOIN series_entries USING (series_id)
LEFT JOIN bases USING (series_id)
WHERE duration_code = '3'
