-- The visits that brought a page.
SELECT * FROM listing_pages WHERE http_status < 400 AND html IS NOT NULL
