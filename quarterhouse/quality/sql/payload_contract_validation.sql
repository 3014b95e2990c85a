-- uses: json_bodies, json_records
WITH good AS (
    SELECT response_id, count(*) AS good_records
    FROM json_records
    WHERE json_type(record, '$."Nation ID"') = 'VARCHAR'
        AND json_type(record, '$.Nation') = 'VARCHAR'
        AND json_type(record, '$.Year') <> 'VARCHAR'
        AND json_type(record, '$.Population') <> 'VARCHAR'
        AND year_text::DOUBLE = abs(trunc(year_text::DOUBLE))
        AND count_text::DOUBLE = abs(trunc(count_text::DOUBLE))
    GROUP BY ALL
)
SELECT
    response_id,
    r.file_path,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 OR body IS NULL THEN 'NO_ANSWER'
        WHEN document IS NULL THEN 'NOT_JSON'
        WHEN data IS NULL THEN 'NO_DATA'
        WHEN len(data) = 0 THEN 'EMPTY'
        WHEN len(data) = good_records THEN 'OK'
        ELSE 'BAD_RECORDS'
    END AS verdict,
    len(data) AS record_count,
    len(data) - coalesce(good_records, 0) AS bad_records
FROM population_responses AS r
LEFT JOIN json_bodies USING (response_id)
LEFT JOIN good USING (response_id)
