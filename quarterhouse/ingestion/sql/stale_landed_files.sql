-- uses: usable_listings, listed_files
WITH newest AS (
    SELECT DISTINCT ON (folder) folder, listing_id FROM usable_listings ORDER BY fetched_at DESC, listing_id DESC
)
SELECT
    file_path,
    (SELECT max(fetched_at) FROM listed_files AS l WHERE l.file_path = f.file_path) AS last_listed_at,
    strlen(content) AS size_bytes
FROM landed_files AS f
JOIN newest ON folder || '/' = regexp_replace(file_path, '[^/]*$', '')
ANTI JOIN listed_files USING (listing_id, file_path)
