-- uses: silver_observations, silver_series, silver_lookups
SELECT finding, code, count(*) AS row_count
FROM (
    SELECT 'UNKNOWN_SERIES', series_id FROM silver_observations ANTI JOIN silver_series USING (series_id)
    UNION ALL
    SELECT 'UNUSED_SERIES', series_id FROM silver_series ANTI JOIN silver_observations USING (series_id)
    UNION ALL
    SELECT 'UNKNOWN_SECTOR', sector_code
    FROM silver_series ANTI JOIN silver_lookups ON lookup_kind = 'sector' AND code = sector_code
    UNION ALL
    SELECT 'UNKNOWN_MEASURE', measure_code
    FROM silver_series ANTI JOIN silver_lookups ON lookup_kind = 'measure' AND code = measure_code
) AS orphans (finding, code)
WHERE code IS NOT NULL
GROUP BY ALL
