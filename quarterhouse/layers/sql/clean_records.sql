-- The population records, of documents and of answers, whose year and count fit their types.
-- uses: json_records
SELECT
    file_path,
    trim(nation_id, ' ') AS nation_id,
    trim(nation, ' ') AS nation,
    TRY_CAST(trunc(TRY_CAST(year_text AS DECIMAL(38, 18))) AS INTEGER) AS year,
    TRY_CAST(trunc(TRY_CAST(count_text AS DECIMAL(38, 18))) AS BIGINT) AS population,
    response_id,
    fetched_at,
    record_no
FROM json_records
WHERE year IS NOT NULL AND population IS NOT NULL
