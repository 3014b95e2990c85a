-- The distinct file names of each usable listing.
-- uses: page_links
SELECT DISTINCT
    listing_id, folder, url, fetched_at, regexp_extract(href, '([^/]+)/*$', 1) AS name,
    folder || '/' || name AS file_path
FROM page_links
WHERE name NOT IN ('', 'pub', 'time.series', 'pr')
    AND NOT starts_with(href, '?')
    AND NOT contains(link_text, '[To Parent Directory]')
