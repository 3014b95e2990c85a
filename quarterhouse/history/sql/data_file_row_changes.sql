-- uses: data_file_observations, newest_offers
WITH last_lines AS (
    SELECT DISTINCT ON (edition, file_path, series_id, year, period) *
    FROM data_file_observations
    SEMI JOIN newest_offers USING (file_path)
    WHERE period IS NOT NULL
    ORDER BY line_no DESC
)
SELECT
    file_path,
    series_id,
    year,
    period,
    CASE WHEN landed.value IS NULL THEN 'INSERTED' WHEN offered.value IS NULL THEN 'DELETED' ELSE 'UPDATED' END
        AS change,
    landed.value AS old_value,
    offered.value AS new_value
FROM (FROM last_lines WHERE edition = 'landed') AS landed
FULL JOIN (FROM last_lines WHERE edition = 'offered') AS offered USING (file_path, series_id, year, period)
WHERE landed.value IS DISTINCT FROM offered.value
