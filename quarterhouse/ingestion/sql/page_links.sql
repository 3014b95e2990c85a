-- The href and the text of every anchor in well-formed markup. Of the entities, only &amp; is decoded.
-- uses: usable_listings
WITH anchors AS (
    SELECT
        * EXCLUDE (html),
        unnest(regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g'), '(?is)<a\s.*?</a>'
        )) AS anchor
    FROM usable_listings
)
SELECT
    *,
    replace(trim(regexp_extract(anchor, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''), '&amp;', '&')
        AS href,
    regexp_replace(anchor, '<[^>]*>', '', 'g') AS link_text
FROM anchors
