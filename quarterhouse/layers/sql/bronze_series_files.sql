-- uses: flat_file_rows
SELECT
    file_path,
    fields[list_position(names, 'series_id')] AS series_id,
    fields[list_position(names, 'sector_code')] AS sector_code,
    fields[list_position(names, 'class_code')] AS class_code,
    fields[list_position(names, 'measure_code')] AS measure_code,
    fields[list_position(names, 'duration_code')] AS duration_code,
    fields[list_position(names, 'seasonal')] AS seasonal,
    fields[list_position(names, 'base_year')] AS base_year,
    fields[list_position(names, 'footnote_codes')] AS footnote_codes,
    fields[list_position(names, 'begin_year')] AS begin_year,
    fields[list_position(names, 'begin_period')] AS begin_period,
    fields[list_position(names, 'end_year')] AS end_year,
    fields[list_position(names, 'end_period')] AS end_period,
    fields[list_position(names, 'successor_id')] AS successor_id
FROM flat_file_rows
WHERE edition = 'landed' AND file_kind = 'series'
