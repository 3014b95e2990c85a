-- uses: clean_observations
SELECT * EXCLUDE (landed_at)
FROM clean_observations
WHERE period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY released_at DESC, line_id DESC) = 1
