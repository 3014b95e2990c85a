-- uses: typed_observations
SELECT
    line_id,
    delivery_id,
    series_id,
    year,
    period,
    value,
    footnote_codes,
    concat_ws(
        ',',
        if(series_id IS NULL, 'null_series_id', NULL),
        if(year_read IS NULL, 'bad_year', NULL),
        if(value_read IS NULL, 'bad_value', NULL)
    ) AS reasons
FROM typed_observations
WHERE NOT passed
