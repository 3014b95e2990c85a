-- uses: json_records
SELECT
    file_path,
    (record_no - 1)::INTEGER AS record_no,
    nation_id AS Nation_ID,
    nation AS Nation,
    year_text::DOUBLE AS Year,
    count_text::DOUBLE AS Population,
    concat_ws(
        ',',
        if(TRY_CAST(trunc(Year) AS INTEGER) IS NULL, 'bad_year', NULL),
        if(TRY_CAST(trunc(Population) AS BIGINT) IS NULL, 'bad_population', NULL)
    ) AS reasons
FROM json_records
WHERE response_id IS NULL AND reasons <> ''
