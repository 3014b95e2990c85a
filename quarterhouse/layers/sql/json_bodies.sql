-- The landed population documents and the good answers. `data` is null unless the body is an object with such an array.
WITH bodies AS (
    SELECT file_path, body FROM population_documents
    UNION ALL BY NAME
    SELECT file_path, body, response_id, fetched_at FROM population_responses WHERE http_status < 400
)
SELECT
    * EXCLUDE (body),
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS document,
    CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') END AS data
FROM bodies
