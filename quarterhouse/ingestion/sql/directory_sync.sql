-- uses: directory_decisions
SELECT file_path, listing_id, status FROM directory_decisions
