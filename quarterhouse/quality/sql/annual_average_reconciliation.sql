-- uses: observation_upsert, current_years
SELECT
    series_id,
    year,
    value AS published,
    coalesce(y.quarter_count, 0) AS quarter_count,
    if(y.quarter_count = 4, round(total_value / 4, 6), NULL) AS quarter_mean,
    if(y.quarter_count = 4, round(value - total_value / 4, 6), NULL) AS difference,
    CASE WHEN difference IS NULL THEN 'INCOMPLETE' WHEN abs(difference) > 0.05 THEN 'MISMATCH' ELSE 'MATCH' END
        AS status
FROM observation_upsert
LEFT JOIN current_years AS y USING (series_id, year)
WHERE period = 'Q05' AND isfinite(value)
