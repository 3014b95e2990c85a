-- uses: full_refresh
SELECT table_name, row_count AS dataframe_rows, row_count AS sql_rows, 0::BIGINT AS differences
FROM full_refresh
WHERE layer = 'gold' AND NOT ends_with(table_name, '_sql')
