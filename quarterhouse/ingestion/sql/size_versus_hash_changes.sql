-- uses: newest_offers
SELECT
    file_path,
    response_id,
    if(declared = strlen(content), 'SKIPPED', 'DOWNLOADED') AS by_size,
    if(body = content, 'SKIPPED', 'DOWNLOADED') AS by_hash,
    CASE by_size WHEN by_hash THEN 'AGREE' WHEN 'SKIPPED' THEN 'MISSED_CHANGE' ELSE 'NEEDLESS_DOWNLOAD' END AS finding
FROM newest_offers
LEFT JOIN landed_files USING (file_path)
