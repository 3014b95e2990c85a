-- uses: current_quarters
WITH levels AS (
    SELECT series_id, median(value) AS series_median, mad(value) AS series_mad
    FROM current_quarters
    GROUP BY ALL
    HAVING count(*) >= 12 AND series_mad > 0
)
SELECT * EXCLUDE (quarter_no), 0.6745 * (value - series_median) / series_mad AS score
FROM current_quarters
JOIN levels USING (series_id)
WHERE round(abs(score), 6) > 3.5
