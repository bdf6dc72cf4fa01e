WITH models AS (
    SELECT model, max(rows_checked) AS size, count(*) FILTER (NOT passed)::INT AS failures
    FROM (FROM {{core_check_results}} UNION ALL FROM {{check_marts}})
    GROUP BY model
),
builds AS (
    SELECT
        *,
        unnest(['error', 'warn']) AS severity,
        list_has_any((SELECT list(model) FROM models WHERE failures > 0), CASE model
            WHEN 'fct_hourly_weather' THEN ['stg_hourly_observations']
            WHEN 'weather_anomalies' THEN ['stg_hourly_observations', 'fct_hourly_weather']
            WHEN 'daily_weather_summary'
                THEN (SELECT list(model) FROM models WHERE model <> 'daily_weather_summary')
        END) AS upstream_failed
    FROM models
)
SELECT
    severity,
    model,
    CASE
        WHEN severity = 'error' AND upstream_failed THEN 'skipped'
        WHEN failures = 0 THEN 'passed'
        WHEN severity = 'error' THEN 'failed'
        ELSE 'warned'
    END AS status,
    if(status = 'skipped', NULL, size) AS row_count,
    if(status = 'skipped', NULL, failures) AS failed_checks
FROM builds
