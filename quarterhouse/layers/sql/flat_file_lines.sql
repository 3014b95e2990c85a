-- The filled lines of the flat files in four editions: as landed, as last offered, after the sync and after a guarded one.
-- uses: newest_offers, synced_files, directory_decisions, guarded_directory_sync
WITH files AS (
    SELECT 'landed' AS edition, file_path, content FROM landed_files
    UNION ALL
    SELECT 'offered', file_path, body FROM newest_offers
    UNION ALL
    SELECT 'synced', file_path, content FROM synced_files WHERE source = 'directory'
    UNION ALL
    SELECT 'guarded', file_path, coalesce(body, content)
    FROM landed_files
    FULL JOIN (
        SELECT file_path, body FROM directory_decisions JOIN guarded_directory_sync USING (file_path, status)
        WHERE status = 'DOWNLOADED'
    ) USING (file_path)
),
lines AS (
    SELECT edition, file_path, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\n|\r') AS texts FROM files)
)
SELECT
    *,
    regexp_extract(file_path, '[^.]*$') AS file_kind,
    [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, chr(9))] AS fields,
    line_no = min(line_no) OVER (PARTITION BY edition, file_path) AS is_header
FROM lines
WHERE regexp_matches(file_path, '\.(AllData|series|sector|measure)$') AND regexp_matches(line, '[^ \t]')
