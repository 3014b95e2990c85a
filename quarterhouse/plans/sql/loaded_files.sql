-- The flat files that reach bronze: all after a plain sync, and those with every required column after a guarded one.
-- uses: flat_file_columns, newest_expected_columns
WITH headers AS (SELECT edition, file_path, file_kind, list(lower(storable_name)) AS names FROM flat_file_columns GROUP BY ALL),
needs AS (SELECT file_kind, list(lower(column_name)) AS needed FROM newest_expected_columns WHERE required GROUP BY ALL)
SELECT edition, file_path
FROM headers
LEFT JOIN needs USING (file_kind)
WHERE edition = 'synced' OR edition = 'guarded' AND list_has_all(names, coalesce(needed, []))
