-- uses: series_entries
WITH RECURSIVE walks (origin, reached, trail) AS (
    SELECT series_id, series_id, [series_id] FROM series_entries
    UNION ALL
    SELECT origin, successor_id, list_append(trail, successor_id)
    FROM walks
    JOIN series_entries ON series_id = reached
    WHERE successor_id <> '' AND NOT list_contains(trail, successor_id)
),
ends AS (
    SELECT origin AS series_id, reached AS final_id, (len(trail) - 1)::INTEGER AS hops, entry_id IS NULL AS dangling
    FROM walks
    LEFT JOIN series_entries ON series_id = reached
    WHERE coalesce(successor_id, '') = ''
)
SELECT
    series_id,
    final_id,
    hops,
    CASE WHEN hops IS NULL THEN 'LOOP' WHEN hops = 0 THEN 'CURRENT' WHEN dangling THEN 'UNKNOWN' ELSE 'REPLACED' END
        AS outcome
FROM series_entries
LEFT JOIN ends USING (series_id)
