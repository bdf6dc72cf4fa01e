SELECT DISTINCT
    response_id,
    run_id,
    status_code,
    CASE
        WHEN status_code IS NULL OR status_code = 429 OR status_code >= 500 THEN 'retryable'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN json_valid(body) THEN 'json'
        ELSE 'not_json'
    END AS outcome,
    CASE WHEN outcome = 'http_error' AND json_type(try_cast(body AS JSON), '$.reason') = 'VARCHAR'
        THEN try_cast(body AS JSON) ->> '$.reason'
    END AS reason,
    outcome = 'retryable' AND attempt < 4 AS retry_allowed
FROM archive_responses
