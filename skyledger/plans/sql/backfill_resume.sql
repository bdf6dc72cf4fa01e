WITH days AS (
    SELECT
        due,
        first(status ORDER BY run_started_at, run_id) IS NOT DISTINCT FROM 'published' AS early,
        last(status ORDER BY run_started_at, run_id) IS NOT DISTINCT FROM 'published' AS late
    FROM {{due_days}}
    LEFT JOIN {{ingest_run_report}} AS report ON report.partition_date = due
    LEFT JOIN ingest_runs USING (run_id)
    WHERE due BETWEEN '2026-08-08' AND '2026-08-12'
    GROUP BY due
),
launches AS (
    SELECT 1 AS launch, due, FALSE AS kept, early AS good FROM days
    UNION ALL
    SELECT 2, due, bool_and(early) OVER (ORDER BY due) AS kept, kept OR late FROM days
),
stops AS (SELECT *, min(if(good, NULL, due)) OVER (PARTITION BY launch) AS stop FROM launches)
SELECT
    launch,
    due AS partition_date,
    CASE
        WHEN kept THEN 'kept' WHEN due > stop THEN 'not_run' WHEN good THEN 'ok' ELSE 'failed'
    END AS status,
    if(
        status IN ('kept', 'ok'),
        (SELECT 24 * count(*) FROM cities),
        (SELECT count(*) FROM weather_observations WHERE partition_date = due)
    ) AS raw_rows,
    stop IS NULL AS models_built
FROM stops
