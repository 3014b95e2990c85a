-- uses: current_quarters
SELECT
    q.series_id,
    count(h.value) AS pair_count,
    CASE
        WHEN pair_count >= 8 AND count(DISTINCT h.value) > 1
            AND count(DISTINCT q.value) FILTER (h.value IS NOT NULL) > 1
        THEN corr(q.value, h.value)
    END AS correlation
FROM current_quarters AS q
LEFT JOIN current_quarters AS h ON h.series_id = 'PRS30006032' AND h.quarter_no = q.quarter_no
WHERE q.series_id <> 'PRS30006032'
GROUP BY q.series_id
