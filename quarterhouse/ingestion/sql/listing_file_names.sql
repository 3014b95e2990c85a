-- uses: listed_files
SELECT
    listing_id,
    name,
    (row_number() OVER (PARTITION BY listing_id ORDER BY name))::INTEGER AS name_no,
    regexp_replace(url, '[^/]*$', '') || name AS file_url
FROM listed_files
