-- The observations that pass the hard rules, trimmed and typed, with the loader's columns.
-- uses: typed_observations
SELECT
    trim(series_id, ' ') AS series_id,
    year_read AS year,
    trim(period, ' ') AS period,
    value_read AS value,
    trim(footnote_codes, ' ') AS footnote_codes,
    released_at,
    line_id,
    landed_at
FROM typed_observations
WHERE passed
