-- The clean observations of the four quarters, with the quarters numbered across years.
-- uses: clean_observations
SELECT *, year::BIGINT * 4 + list_position(['Q01', 'Q02', 'Q03', 'Q04'], period) - 1 AS quarter_no
FROM clean_observations
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
