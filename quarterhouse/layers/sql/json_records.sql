-- Every element of a data array, with its year and its count as text where they are readable.
-- uses: json_bodies
SELECT
    *,
    record ->> '$."Nation ID"' AS nation_id,
    record ->> '$.Nation' AS nation,
    CASE
        WHEN json_type(record, '$.Year') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(record ->> '$.Year', ' *[+-]?[0-9]+ *')
        THEN trim(record ->> '$.Year')
    END AS year_text,
    CASE
        WHEN json_type(record, '$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(record ->> '$.Population', ' *[+-]?[0-9]+ *')
        THEN trim(record ->> '$.Population')
    END AS count_text
FROM (
    SELECT file_path, response_id, fetched_at, generate_subscripts(data, 1) AS record_no, unnest(data) AS record
    FROM json_bodies
)
