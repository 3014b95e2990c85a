-- uses: typed_observations
SELECT
    column_name,
    bad_text,
    count(*) AS row_estimate,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS bad_total
FROM (
    SELECT 'year', trim(year, ' ') FROM typed_observations WHERE year_read IS NULL
    UNION ALL
    SELECT 'value', trim(value, ' ') FROM typed_observations WHERE value_read IS NULL
) AS unreadable (column_name, bad_text)
WHERE bad_text IS NOT NULL
GROUP BY column_name, bad_text
QUALIFY row_estimate * 50 >= bad_total
