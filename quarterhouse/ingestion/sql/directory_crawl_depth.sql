-- uses: usable_listings, page_links
WITH RECURSIVE visited AS (
    SELECT DISTINCT ON (url) url, listing_id FROM usable_listings ORDER BY fetched_at DESC, listing_id DESC
),
links AS (
    SELECT DISTINCT url AS source, array_to_string(string_split(url, '/')[:3], '/') || href AS target
    FROM page_links
    SEMI JOIN visited USING (listing_id)
    WHERE starts_with(href, '/') AND ends_with(href, '/')
),
walks (url, depth) AS (
    SELECT url, 0 FROM visited WHERE ends_with(url, '/pub/time.series/')
    UNION
    SELECT target, depth + 1 FROM walks JOIN links ON source = url WHERE depth < (SELECT count(*) FROM visited)
),
depths AS (SELECT url, min(depth) AS depth FROM walks GROUP BY ALL),
parents AS (
    SELECT target AS url, depth + 1 AS depth, min(source) AS parent FROM depths JOIN links ON source = url GROUP BY ALL
)
SELECT url, depth, parent AS reached_from FROM visited LEFT JOIN depths USING (url) LEFT JOIN parents USING (url, depth)
