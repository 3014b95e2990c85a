-- uses: checked_responses
SELECT
    response_id,
    file_path,
    strlen(body) AS body_bytes,
    CASE
        WHEN NOT answered THEN 'NO_ANSWER'
        WHEN regexp_matches(body, '(?i)^[\s\v]*(<!doctype html|<html)') THEN 'HTML_PAGE'
        WHEN body = '' THEN 'EMPTY'
        WHEN garbled THEN 'BAD_LENGTH'
        WHEN declared <> body_bytes THEN 'LENGTH_MISMATCH'
        ELSE 'OK'
    END AS verdict
FROM checked_responses
