-- uses: clean_observations
SELECT series_id, year, period, value, footnote_codes FROM clean_observations
