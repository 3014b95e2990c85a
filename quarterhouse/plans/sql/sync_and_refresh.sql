-- uses: folder_best_years
SELECT * EXCLUDE (edition) FROM folder_best_years WHERE edition = 'synced'
