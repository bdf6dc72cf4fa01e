-- Each request of each run, with the response that answers it if there is one.
SELECT
    run_id,
    batch_id,
    first(response_id ORDER BY attempt, response_id)
        FILTER (attempt <= 4 AND status_code <> 429 AND status_code < 500) AS response_id
FROM archive_responses
GROUP BY ALL
