-- The columns of each kind's newest schema version.
SELECT * FROM expected_columns QUALIFY schema_version = max(schema_version) OVER (PARTITION BY file_kind)
