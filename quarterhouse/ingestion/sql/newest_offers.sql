-- The newest response with a body for each path.
-- uses: checked_responses
SELECT DISTINCT ON (file_path) * FROM checked_responses WHERE answered ORDER BY fetched_at DESC, response_id DESC
