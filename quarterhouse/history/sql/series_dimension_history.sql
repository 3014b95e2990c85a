-- uses: silver_series
WITH openings AS (
    SELECT *, [sector_code, measure_code] AS codes
    FROM silver_series
    QUALIFY codes IS DISTINCT FROM lag(codes) OVER (PARTITION BY series_id ORDER BY landed_at, entry_id)
)
SELECT
    series_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    sector_code,
    measure_code,
    landed_at AS valid_from,
    lead(landed_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY series_id ORDER BY landed_at, entry_id)
