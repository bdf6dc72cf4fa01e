SELECT
    as_of,
    last_load,
    (epoch_us(as_of) - epoch_us(last_load)) / 3600e6 AS age_hours,
    CASE
        WHEN last_load IS NULL OR age_hours >= 48 THEN 'fail'
        WHEN age_hours >= 36 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM generate_series(
    TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-09-14 00:00:00+00', INTERVAL 1 HOUR
) AS moments (as_of)
ASOF LEFT JOIN (SELECT DISTINCT ingested_at_utc AS last_load FROM weather_observations)
    ON as_of >= last_load
