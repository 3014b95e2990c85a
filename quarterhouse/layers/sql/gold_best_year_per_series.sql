-- uses: yearly_totals_by_quarter, silver_series, silver_lookups
WITH best AS (
    SELECT DISTINCT ON (series_id) series_id, year, total_value
    FROM yearly_totals_by_quarter
    ORDER BY round(total_value, 6) DESC, year
)
SELECT
    best.*,
    m.label AS measure,
    s.label AS industry,
    CASE WHEN entry_id IS NOT NULL THEN concat_ws(' - ', s.label, m.label) END AS series_title
FROM best
LEFT JOIN silver_series USING (series_id)
LEFT JOIN silver_lookups AS s ON s.lookup_kind = 'sector' AND s.code = sector_code
LEFT JOIN silver_lookups AS m ON m.lookup_kind = 'measure' AND m.code = measure_code
