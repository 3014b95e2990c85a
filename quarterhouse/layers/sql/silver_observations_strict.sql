WITH stripped AS (
    SELECT
        line_id,
        nullif(
            regexp_replace(
                COLUMNS('^(series_id|year|period|value|footnote_codes)$'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
            ),
            ''
        ) AS "\1"
    FROM raw_observations
)
SELECT * REPLACE (TRY_CAST(year AS INTEGER) AS year, TRY_CAST(value AS DOUBLE) AS value)
FROM stripped
WHERE series_id IS NOT NULL
    AND regexp_full_match(year, '[+-]?[0-9]+')
    AND TRY_CAST(year AS INTEGER) IS NOT NULL
    AND regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(value AS DOUBLE))
