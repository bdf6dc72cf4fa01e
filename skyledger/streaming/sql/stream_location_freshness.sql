SELECT
    city_id AS location_id,
    max(ingested_at_utc) AS last_load,
    max(hour_ts_utc) AS last_hour,
    (epoch_us(TIMESTAMPTZ '2026-09-10 00:00:00+00') - epoch_us(last_load)) / 3600e6 AS age_hours,
    CASE
        WHEN last_load IS NULL OR age_hours >= 48 THEN 'fail'
        WHEN age_hours >= 36 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM cities LEFT JOIN (
    FROM weather_observations WHERE ingested_at_utc <= TIMESTAMPTZ '2026-09-10 00:00:00+00'
) USING (city_id)
GROUP BY city_id
