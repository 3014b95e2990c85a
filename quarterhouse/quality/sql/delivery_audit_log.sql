-- uses: typed_observations
SELECT
    delivery_id,
    max(o.landed_at) AS landed_at,
    (epoch_us(max(o.landed_at)) - epoch_us(min(released_at))) / 1e6 AS delay_seconds,
    count(*) AS rows_read,
    rows_read - count(DISTINCT line_id) AS replayed_rows,
    count(*) FILTER (passed) AS rows_kept,
    rows_read - rows_kept AS rows_dropped,
    rows_dropped / rows_read AS failure_rate,
    rows_dropped * 20 > rows_read AS alert
FROM typed_observations AS o
GROUP BY delivery_id
