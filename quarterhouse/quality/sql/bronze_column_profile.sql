SELECT
    strftime(landed_at, '%Y-%m') AS landed_month,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (regexp_matches(cell, '^ | $') AND regexp_matches(cell, '[^ ]')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length
FROM raw_observations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (series_id, year, period, value, footnote_codes))
GROUP BY ALL
