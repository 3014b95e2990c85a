-- uses: clean_observations
WITH openings AS (
    SELECT *
    FROM clean_observations
    WHERE period IS NOT NULL
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, year, period ORDER BY released_at, line_id)
)
SELECT
    series_id,
    year,
    period,
    (row_number() OVER in_time)::INTEGER AS version_no,
    value,
    released_at AS valid_from,
    lead(released_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY series_id, year, period ORDER BY released_at, line_id)
