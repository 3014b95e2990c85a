-- uses: json_records, newest_expected_columns
WITH objects AS (SELECT * FROM json_records WHERE response_id IS NOT NULL AND json_type(record) = 'OBJECT'),
found AS (SELECT fetched_at, unnest(list_distinct(json_keys(record))) AS key_name FROM objects),
wanted AS (
    SELECT DISTINCT column_name AS key_name, true AS expected FROM newest_expected_columns WHERE file_kind = 'json'
)
SELECT
    key_name,
    count(fetched_at) AS records_with,
    (SELECT count(*) FROM objects) - records_with AS records_without,
    min(fetched_at) AS first_seen_at,
    CASE
        WHEN expected IS NULL THEN 'UNEXPECTED'
        WHEN records_with < (SELECT count(*) FROM objects) THEN 'MISSING'
        ELSE 'OK'
    END AS status
FROM found
FULL JOIN wanted USING (key_name)
GROUP BY key_name, expected
