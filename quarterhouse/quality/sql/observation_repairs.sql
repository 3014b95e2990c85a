-- uses: typed_observations
WITH stripped AS (
    SELECT
        *,
        replace(regexp_replace(year, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'O', '0') AS year_text,
        regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
        regexp_replace(replace(bare, chr(8722), '-'), '\([a-z]\)$', '') AS unmarked,
        if(regexp_matches(unmarked, '^[^,]*[0-9](,[0-9]{3})+\.[^,]*$'), replace(unmarked, ',', ''), unmarked)
            AS value_text
    FROM typed_observations
    WHERE series_id IS NOT NULL AND NOT passed
)
SELECT
    trim(series_id, ' ') AS series_id,
    year_text::INTEGER AS year,
    trim(period, ' ') AS period,
    value_text::DOUBLE AS value,
    trim(footnote_codes, ' ') AS footnote_codes,
    line_id,
    stripped.year AS raw_year,
    stripped.value AS raw_value
FROM stripped
WHERE regexp_full_match(year_text, '[+-]?[0-9]+')
    AND TRY_CAST(year_text AS INTEGER) IS NOT NULL
    AND regexp_full_match(value_text, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\s*')
