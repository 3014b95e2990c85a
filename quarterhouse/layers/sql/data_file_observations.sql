-- The lines of the data files that pass the hard rules, trimmed and typed.
-- uses: data_file_rows
SELECT * REPLACE (
    trim(series_id, ' ') AS series_id,
    TRY_CAST(year AS INTEGER) AS year,
    trim(period, ' ') AS period,
    TRY_CAST(value AS DOUBLE) AS value
)
FROM data_file_rows
WHERE series_id IS NOT NULL
    AND regexp_full_match(year, '[\s\v]*[+-]?[0-9]+[\s\v]*')
    AND TRY_CAST(year AS INTEGER) IS NOT NULL
    AND regexp_full_match(value, '[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)[\s\v]*')
