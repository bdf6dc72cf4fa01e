WITH routes AS (
    SELECT response_id, outcome, CASE
        WHEN run_id NOT IN (SELECT run_id FROM ingest_runs) THEN 'unknown_run'
        WHEN retry_allowed THEN NULL
        WHEN outcome = 'retryable' THEN 'exhausted'
        WHEN outcome <> 'json' THEN outcome
        ELSE 'rule_' || failed_rule
    END AS fault
    FROM {{response_triage}} LEFT JOIN {{payload_validate}} USING (response_id)
)
SELECT
    response_id,
    if(fault IS NOT NULL, 'quarantine', if(outcome = 'json', 'decoded', 'retry')) AS destination,
    fault AS reason,
    count(hour_ts_utc) AS rows_written
FROM routes LEFT JOIN {{payload_decode}} USING (response_id)
GROUP BY ALL
