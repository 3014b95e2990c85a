-- uses: current_quarters
SELECT
    q.* EXCLUDE (quarter_no),
    q.value - back1.value AS quarter_change,
    q.value - back4.value AS year_change,
    100 * year_change / nullif(abs(back4.value), 0) AS year_change_pct,
    (q.value + back1.value + back2.value + back3.value) / 4 AS four_quarter_mean
FROM current_quarters AS q
LEFT JOIN current_quarters AS back1 ON back1.series_id = q.series_id AND back1.quarter_no = q.quarter_no - 1
LEFT JOIN current_quarters AS back2 ON back2.series_id = q.series_id AND back2.quarter_no = q.quarter_no - 2
LEFT JOIN current_quarters AS back3 ON back3.series_id = q.series_id AND back3.quarter_no = q.quarter_no - 3
LEFT JOIN current_quarters AS back4 ON back4.series_id = q.series_id AND back4.quarter_no = q.quarter_no - 4
