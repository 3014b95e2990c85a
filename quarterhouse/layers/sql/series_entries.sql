-- The latest metadata entry of every series.
-- uses: silver_series
SELECT * FROM silver_series QUALIFY entry_id = max(entry_id) OVER (PARTITION BY series_id)
