-- uses: json_bodies
WITH pages_read AS (
    SELECT
        regexp_replace(file_path, '/?[^/]*$', '') AS folder,
        if(json_type(document, '$.page.offset') LIKE '%INT', TRY_CAST(document ->> '$.page.offset' AS INTEGER), NULL)
            AS start,
        if(json_type(document, '$.page.total') LIKE '%INT', TRY_CAST(document ->> '$.page.total' AS INTEGER), NULL)
            AS total,
        len(data) AS size,
        start >= 0 AND total >= 0 AND size >= 0 AS usable
    FROM json_bodies
    WHERE response_id IS NULL
),
positions AS (SELECT DISTINCT folder, unnest(range(start, start + size)) AS place FROM pages_read WHERE usable),
folders AS (
    SELECT
        folder,
        count(*) AS documents,
        count(*) FILTER (usable) AS usable_pages,
        max(total::BIGINT) FILTER (usable) AS declared_total,
        coalesce(sum(size) FILTER (usable), 0)::BIGINT AS received_records
    FROM pages_read
    GROUP BY ALL
)
SELECT *, covered_records IS NOT DISTINCT FROM declared_total AS complete
FROM (
    SELECT folders.*, count(*) FILTER (place < declared_total) AS covered_records
    FROM folders
    LEFT JOIN positions USING (folder)
    GROUP BY ALL
)
