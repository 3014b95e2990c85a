-- uses: series_entries, silver_lookups
SELECT
    series_id,
    sector_code,
    measure_code,
    min(s.label) AS industry,
    min(m.label) AS measure,
    concat_ws(' - ', industry, measure) AS series_title,
    count(DISTINCT s.label) > 1 OR count(DISTINCT m.label) > 1 AS ambiguous
FROM series_entries
LEFT JOIN silver_lookups AS s ON s.lookup_kind = 'sector' AND s.code = sector_code
LEFT JOIN silver_lookups AS m ON m.lookup_kind = 'measure' AND m.code = measure_code
GROUP BY series_id, sector_code, measure_code
