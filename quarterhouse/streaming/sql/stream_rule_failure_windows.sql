-- uses: typed_observations
SELECT
    window_start,
    window_start + INTERVAL 7 DAYS AS window_end,
    count(*) AS row_count,
    count(*) FILTER (NOT passed) AS failed_rows,
    failed_rows / row_count AS failure_rate,
    failed_rows * 50 > row_count AS alert
FROM (
    SELECT passed, (released_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start
    FROM typed_observations
)
GROUP BY window_start
