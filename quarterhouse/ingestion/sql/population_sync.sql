WITH answers AS (SELECT *, CASE WHEN http_status < 400 THEN md5(body) END AS offered FROM population_responses),
replayed AS (
    SELECT
        response_id,
        file_path,
        offered,
        coalesce(lag(offered IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY fetched_at, response_id), md5(d.body))
            AS held
    FROM answers
    LEFT JOIN population_documents AS d USING (file_path)
)
SELECT
    response_id,
    file_path,
    CASE WHEN offered IS NULL THEN 'FAILED' WHEN offered = held THEN 'SKIPPED' ELSE 'DOWNLOADED' END AS status,
    coalesce(offered, held) AS stored_md5
FROM replayed
