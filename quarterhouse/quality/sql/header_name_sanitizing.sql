-- uses: flat_file_columns
SELECT
    file_path,
    column_no,
    raw_name,
    storable_name,
    count(*) OVER (PARTITION BY file_path, lower(storable_name)) > 1 AS collides
FROM flat_file_columns
WHERE edition = 'landed'
