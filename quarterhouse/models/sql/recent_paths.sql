-- The twenty quarters of 2020 to 2024 in time order, for each series that has them all and is not constant.
-- uses: current_quarters
SELECT series_id, list(value ORDER BY quarter_no) AS path
FROM current_quarters
WHERE year BETWEEN 2020 AND 2024
GROUP BY series_id
HAVING count(*) = 20 AND min(value) < max(value)
