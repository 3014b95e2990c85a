-- uses: files_before_sync
SELECT
    source,
    file_path,
    string_split(file_path, '/')[-1] AS file_name,
    modified_at,
    strlen(content) AS size_bytes,
    md5(content) AS md5
FROM files_before_sync
