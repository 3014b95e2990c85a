-- Each folder's labelled best years, from the files that each edition loads.
-- uses: data_file_observations, flat_file_rows, loaded_files
WITH best AS (
    SELECT edition, regexp_replace(file_path, '/?[^/]*$', '') AS folder, series_id, year, sum(value) AS total_value
    FROM data_file_observations
    JOIN loaded_files USING (edition, file_path)
    WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
    GROUP BY edition, folder, series_id, year
    QUALIFY row_number() OVER (PARTITION BY edition, folder, series_id ORDER BY round(total_value, 6) DESC, year) = 1
),
described AS (
    SELECT
        edition,
        regexp_replace(file_path, '/?[^/]*$', '') AS folder,
        file_kind,
        trim(fields[1], ' ') AS code,
        if(len(names) > 1, trim(fields[2], ' '), NULL) AS label,
        trim(fields[list_position(names, 'series_id')], ' ') AS series_id,
        trim(fields[list_position(names, 'sector_code')], ' ') AS sector_code,
        trim(fields[list_position(names, 'measure_code')], ' ') AS measure_code
    FROM flat_file_rows
    JOIN loaded_files USING (edition, file_path)
)
SELECT
    best.*,
    m.label AS measure,
    s.label AS industry,
    if(e.series_id IS NULL, NULL, concat_ws(' - ', s.label, m.label)) AS series_title
FROM best
LEFT JOIN described AS e
    ON e.edition = best.edition AND e.folder = best.folder AND e.file_kind = 'series' AND e.series_id = best.series_id
LEFT JOIN described AS s
    ON s.edition = best.edition AND s.folder = best.folder AND s.file_kind = 'sector' AND s.code = e.sector_code
LEFT JOIN described AS m
    ON m.edition = best.edition AND m.folder = best.folder AND m.file_kind = 'measure' AND m.code = e.measure_code
