-- The landed files of both sources.
SELECT 'directory' AS source, file_path, modified_at, content FROM landed_files
UNION ALL
SELECT 'population', file_path, modified_at, body FROM population_documents
