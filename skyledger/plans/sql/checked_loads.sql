WITH published AS (SELECT DISTINCT partition_date AS loaded FROM {{ingest_days}}),
results AS (
    (
        WITH stored_raw AS {{reconciled_raw}}, stored_fact AS {{reconciled_fact}}
        SELECT
            'daily_reconciliation' AS job,
            (SELECT count(*) = 8 FROM published WHERE loaded BETWEEN '2026-09-06' AND '2026-09-13')
                AS complete,
            true AS ran,
            *
        FROM {{stored_check_results}}
    )
    UNION ALL
    (
        WITH incoming AS (
            FROM {{ingest_days}} WHERE partition_date BETWEEN '2026-08-08' AND '2026-08-12'
        ),
        stored_raw AS {{raw_with_incoming}},
        stored_fact AS {{backfill_range}},
        complete AS (SELECT count(DISTINCT partition_date) = 5 FROM incoming)
        SELECT 'backfill_range', (FROM complete), (FROM complete), * FROM {{stored_check_results}}
    )
)
SELECT
    job,
    model,
    check_name,
    if(ran, violations, NULL) AS violations,
    if(ran, passed, NULL) AS passed,
    complete AND bool_and(passed) OVER (PARTITION BY job) AS job_ok
FROM results
