-- uses: usable_listings, listed_files
WITH visits AS (
    SELECT
        listing_id, folder, fetched_at,
        lag(listing_id) OVER (PARTITION BY folder ORDER BY fetched_at, listing_id) AS earlier
    FROM usable_listings
    QUALIFY earlier IS NOT NULL
),
names_now AS (SELECT v.listing_id, name, v.folder, v.fetched_at FROM visits AS v JOIN listed_files USING (listing_id)),
names_before AS (
    SELECT v.listing_id, name, v.folder, v.fetched_at FROM visits AS v JOIN listed_files AS f ON f.listing_id = earlier
)
SELECT *, 'ADDED' AS change FROM (FROM names_now EXCEPT FROM names_before)
UNION ALL
SELECT *, 'REMOVED' FROM (FROM names_before EXCEPT FROM names_now)
