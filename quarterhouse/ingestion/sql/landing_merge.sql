-- uses: synced_files
SELECT source, file_path, action, strlen(content) AS size_bytes, md5(content) AS md5 FROM synced_files
