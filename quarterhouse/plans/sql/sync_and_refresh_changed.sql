-- An empty file has no rows, so one that is added or stays empty changes nothing.
-- uses: sync_and_refresh, synced_files
WITH changed AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder
    FROM synced_files
    LEFT JOIN landed_files USING (file_path)
    WHERE source = 'directory'
        AND regexp_matches(file_path, '\.(AllData|series|sector|measure)$')
        AND synced_files.content <> coalesce(landed_files.content, '')
)
SELECT *, folder IN (SELECT folder FROM changed) AS rebuilt FROM sync_and_refresh
