-- uses: flat_file_lines
WITH files AS (
    SELECT
        regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        regexp_extract(file_path, '[^.]*$') AS file_kind,
        CASE
            WHEN lines IS NULL THEN 1
            WHEN regexp_matches(content, '(?i)^[\s\v]*<(!doctype html|html)') THEN 2
            WHEN lines = 1 THEN 3
            ELSE 4
        END AS state
    FROM landed_files
    LEFT JOIN (SELECT file_path, count(*) AS lines FROM flat_file_lines WHERE edition = 'landed' GROUP BY ALL)
        USING (file_path)
    WHERE regexp_matches(file_path, '\.(AllData|series|sector|measure)$')
),
folders AS (SELECT DISTINCT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder FROM landed_files),
needed AS (SELECT folder, unnest(['AllData', 'series', 'sector', 'measure']) AS file_kind FROM folders)
SELECT folder, file_kind, coalesce(['EMPTY', 'ERROR_PAGE', 'HEADER_ONLY'][max(state)], 'ABSENT') AS finding
FROM needed
LEFT JOIN files USING (folder, file_kind)
GROUP BY folder, file_kind
HAVING max(state) IS DISTINCT FROM 4
