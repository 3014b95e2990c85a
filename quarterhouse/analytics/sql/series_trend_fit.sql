-- uses: current_quarters
SELECT
    series_id,
    count(*) AS value_count,
    regr_slope(value, elapsed) AS slope,
    regr_intercept(value, elapsed) AS level_2017,
    if(count(DISTINCT value) > 1, regr_r2(value, elapsed), NULL) AS r_squared
FROM (SELECT *, quarter_no / 4 - 2017 AS elapsed FROM current_quarters)
GROUP BY series_id
HAVING value_count >= 8
