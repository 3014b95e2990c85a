-- uses: quarterly_observations
SELECT
    series_id,
    year AS after_year,
    period AS after_period,
    lead(year) OVER in_time AS before_year,
    lead(period) OVER in_time AS before_period,
    lead(quarter_no) OVER in_time - quarter_no - 1 AS missing_quarters
FROM quarterly_observations
WINDOW in_time AS (PARTITION BY series_id ORDER BY quarter_no)
QUALIFY missing_quarters > 0
