-- uses: directory_sync, population_sync
SELECT status, count(file_path) AS item_count
FROM (VALUES ('SKIPPED'), ('DOWNLOADED'), ('FAILED')) AS statuses (status)
LEFT JOIN (FROM directory_sync UNION ALL BY NAME FROM population_sync) USING (status)
GROUP BY ALL
