-- uses: silver_observations, series_entries
WITH spans AS (
    SELECT
        series_id,
        TRY_CAST(regexp_extract(begin_year, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS declared_begin,
        TRY_CAST(regexp_extract(end_year, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS declared_end,
        min(year) AS first_year,
        max(year) AS last_year,
        count(DISTINCT year) AS years_seen
    FROM series_entries
    LEFT JOIN silver_observations USING (series_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN years_seen = 0 THEN 'NO_DATA'
        WHEN declared_begin IS NULL OR declared_end IS NULL THEN 'UNDECLARED'
        WHEN first_year < declared_begin OR last_year > declared_end THEN 'OUTSIDE'
        WHEN years_seen < declared_end::BIGINT - declared_begin + 1 THEN 'INCOMPLETE'
        ELSE 'COMPLETE'
    END AS status
FROM spans
