-- uses: directory_decisions, file_response_validation
SELECT file_path, listing_id, if(status = 'DOWNLOADED' AND verdict <> 'OK', 'FAILED', status) AS status
FROM directory_decisions
LEFT JOIN file_response_validation USING (response_id, file_path)
