-- uses: flat_file_columns, flat_file_rows, json_bodies, json_records
WITH stored (table_name, file_kind) AS (
    VALUES ('bronze_observations', 'AllData'), ('bronze_series', 'series'), ('bronze_sectors', 'sector'),
        ('bronze_measures', 'measure'), ('silver_series', 'series')
),
arrived AS (
    SELECT DISTINCT table_name, lower(storable_name) AS column_name
    FROM flat_file_columns JOIN stored USING (file_kind)
    WHERE edition = 'synced' AND storable_name <> ''
),
lines AS (
    SELECT table_name, names, if(table_name = 'silver_series', [trim(f, ' ') FOR f IN fields], fields) AS texts
    FROM flat_file_rows JOIN stored USING (file_kind)
    WHERE edition = 'synced' AND (table_name <> 'silver_series' OR fields[list_position(names, 'series_id')] IS NOT NULL)
),
newest AS (
    SELECT file_path, last(response_id ORDER BY fetched_at NULLS FIRST, response_id) AS landed_id
    FROM json_bodies
    GROUP BY ALL
),
records AS (
    SELECT file_path, record_no, record FROM json_records JOIN newest USING (file_path)
    WHERE response_id IS NOT DISTINCT FROM landed_id
),
keyed AS (
    SELECT file_path, record_no, lower(regexp_replace(key, '[ ,;{}()\n\t=]', '_', 'g')) AS column_name, type
    FROM (SELECT * FROM records WHERE json_type(record) = 'OBJECT'), json_each(record)
)
SELECT
    table_name,
    column_name,
    count(names) AS row_count,
    count(texts[list_position(names, column_name)]) AS filled_rows,
    count(DISTINCT texts[list_position(names, column_name)]) AS distinct_values
FROM arrived
LEFT JOIN lines USING (table_name)
GROUP BY ALL
UNION ALL
SELECT
    'bronze_population', column_name, (SELECT count(*) FROM records),
    count(DISTINCT (file_path, record_no)) FILTER (type <> 'NULL'), NULL
FROM keyed
WHERE column_name <> ''
GROUP BY column_name
