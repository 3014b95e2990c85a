-- uses: quarterly_observations, series_entries
WITH quarters AS (
    SELECT
        series_id,
        year,
        last(value ORDER BY released_at, line_id) - first(value ORDER BY released_at, line_id) AS revision
    FROM quarterly_observations
    WHERE isfinite(value)
    GROUP BY series_id, year, period
)
SELECT
    measure_code,
    year,
    count(*) AS quarter_count,
    count(*) FILTER (revision <> 0) AS revised_count,
    avg(revision) FILTER (revision <> 0) AS mean_revision,
    avg(abs(revision)) FILTER (revision <> 0) AS mean_abs_revision,
    max(abs(revision)) FILTER (revision <> 0) AS max_abs_revision
FROM quarters
JOIN series_entries USING (series_id)
WHERE measure_code IS NOT NULL
GROUP BY ALL
