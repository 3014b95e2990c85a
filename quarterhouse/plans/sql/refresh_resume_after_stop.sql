-- uses: full_refresh
SELECT table_name, row_count, if(layer = 'bronze' OR table_name = 'silver_observations', 1, 2) AS attempt
FROM full_refresh
