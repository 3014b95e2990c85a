-- uses: quarterly_observations
SELECT
    series_id,
    year,
    sum(value) FILTER (period = 'Q01') AS q1,
    sum(value) FILTER (period = 'Q02') AS q2,
    sum(value) FILTER (period = 'Q03') AS q3,
    sum(value) FILTER (period = 'Q04') AS q4,
    sum(value) AS total_value,
    count(*) AS row_count
FROM quarterly_observations
GROUP BY ALL
