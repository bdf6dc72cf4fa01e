WITH answers AS {{request_answers}},
sent AS (
    SELECT
        run_id,
        count(*) AS asked,
        count(response_id) AS answered,
        count(*) FILTER (accepted) AS good
    FROM answers LEFT JOIN {{payload_validate}} USING (response_id)
    GROUP BY run_id
),
received AS (
    SELECT run_id, count(*) AS size, {{null_counts}} AS gaps
    FROM answers JOIN {{payload_decode}} USING (response_id)
    GROUP BY run_id
)
SELECT
    run_id,
    partition_date,
    CASE
        WHEN asked IS NULL THEN 'no_response'
        WHEN good < answered THEN 'invalid'
        WHEN answered < asked THEN 'exhausted'
        WHEN size = (SELECT 24 * count(*) FROM cities) THEN 'published'
        ELSE 'blocked'
    END AS status,
    coalesce(asked, 0) AS requests,
    if(good = asked, coalesce(size, 0), 0) AS rows_landed,
    if(good = asked, gaps, NULL) AS null_counts,
    CASE WHEN good = asked THEN concat(
        strftime(partition_date, 'year=%Y/month=%m/day=%d/'),
        strftime(timezone('UTC', run_started_at), 'ingested_at=%Y-%m-%dT%H-%M-%SZ'),
        '_run=', run_id[:8], '.parquet'
    ) END AS snapshot_path
FROM ingest_runs LEFT JOIN sent USING (run_id) LEFT JOIN received USING (run_id)
