-- Each staged hour with its city and its number of flags.
SELECT * REPLACE (coalesce(flags, 0) AS flags)
FROM {{stg_hourly_observations}}
JOIN {{zoned_cities}} USING (location_id)
LEFT JOIN (
    SELECT location_id, hour_ts_utc, count(*) AS flags FROM {{weather_anomalies}} GROUP BY ALL
) USING (location_id, hour_ts_utc)
