SELECT trim(COLUMNS(* EXCLUDE (entry_id, landed_at)), ' '), entry_id, landed_at
FROM raw_series
WHERE series_id IS NOT NULL
