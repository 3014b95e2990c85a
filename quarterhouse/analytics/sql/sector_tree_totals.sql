-- uses: current_quarters, series_entries
WITH RECURSIVE memberships AS (
    SELECT series_id, duration_code, sector_code FROM series_entries
    UNION
    SELECT series_id, duration_code, trim(parent_code, ' ')
    FROM memberships AS m
    JOIN raw_sectors AS s ON trim(s.sector_code, ' ') = m.sector_code
)
SELECT
    sector_code,
    duration_code,
    year,
    count(DISTINCT series_id) AS series_count,
    count(*) AS value_count,
    fsum(value) AS total_value
FROM current_quarters
JOIN memberships USING (series_id)
WHERE sector_code IS NOT NULL AND duration_code IS NOT NULL
GROUP BY ALL
