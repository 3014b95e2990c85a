SELECT 'sector' AS lookup_kind, trim(#1, ' ') AS code, trim(#2, ' ') AS label FROM raw_sectors
UNION ALL
SELECT 'measure', trim(#1, ' '), trim(#2, ' ') FROM raw_measures
