WITH rates AS (
    SELECT location_id, date_utc, measure, count(*) AS size, (size - count(reading)) / size AS rate
    FROM {{stg_hourly_observations}} UNPIVOT INCLUDE NULLS (
        reading FOR measure IN (COLUMNS('_(c|pct|mm|hpa|kmh|deg)$'))
    )
    GROUP BY location_id, date_utc, measure
)
SELECT
    location_id,
    date_utc,
    size AS hours_observed,
    list(measure ORDER BY measure) AS failing_columns,
    max(rate) AS worst_null_rate
FROM rates
WHERE rate > 0.05
GROUP BY ALL
