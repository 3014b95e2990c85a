-- Every file response with whether its length is garbled, its declared size, and whether probe and download worked.
SELECT
    *,
    coalesce(NOT regexp_full_match(content_length, ' *[+-]?[0-9]+ *'), false) AS garbled,
    CASE WHEN NOT garbled THEN nullif(greatest(TRY_CAST(content_length AS DOUBLE), 0), 0) END AS declared,
    coalesce(if(head_status IN (403, 405), get_status, head_status) < 400, false) AND NOT garbled AS probed,
    coalesce(get_status < 400, false) AND body IS NOT NULL AS answered
FROM file_responses
