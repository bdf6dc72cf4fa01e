-- Each distinct response whose body is JSON.
SELECT DISTINCT * EXCLUDE (body), try_cast(body AS JSON) AS document
FROM archive_responses
WHERE status_code = 200 AND json_valid(body)
