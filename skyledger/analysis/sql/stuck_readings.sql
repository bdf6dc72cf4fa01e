WITH hours AS {{stg_hourly_observations}},
steps AS (
    SELECT
        *,
        lag((hour_ts_utc + INTERVAL 1 HOUR, observed_value))
            OVER (PARTITION BY location_id, variable ORDER BY hour_ts_utc)
            IS DISTINCT FROM (hour_ts_utc, observed_value) AS moved
    FROM {{readings_of_hours}}
    WHERE variable <> 'precipitation_mm'
)
SELECT
    location_id,
    variable,
    min(hour_ts_utc) AS first_hour,
    max(hour_ts_utc) AS last_hour,
    count(*) AS stuck_hours,
    min(observed_value) AS value
FROM (
    SELECT *, sum(moved::INT) OVER (PARTITION BY location_id, variable ORDER BY hour_ts_utc) AS run
    FROM steps
)
GROUP BY location_id, variable, run
HAVING stuck_hours >= 12
