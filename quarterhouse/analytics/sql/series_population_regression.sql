-- uses: current_quarters, national_population
SELECT
    series_id,
    count(*) AS pair_count,
    regr_slope(value, population / 1e6) AS slope,
    regr_intercept(value, population / 1e6) AS intercept,
    if(count(DISTINCT value) > 1, regr_r2(value, population / 1e6), NULL) AS r_squared
FROM current_quarters
JOIN national_population USING (year)
WHERE period = 'Q01'
GROUP BY series_id
HAVING pair_count >= 5 AND count(DISTINCT population) > 1
