SELECT * EXCLUDE (response_id)
FROM {{payload_decode}}
WHERE response_id IN (
    SELECT response_id FROM {{request_answers}}
    WHERE run_id IN (
        SELECT arg_max(run_id, snapshot_path) FROM {{ingest_run_report}}
        WHERE status = 'published'
        GROUP BY partition_date
    )
)
