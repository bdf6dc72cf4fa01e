WITH flags AS (
    SELECT
        *,
        if(z_score > 0, 'high', 'low') AS direction,
        (-round(abs(z_score), 6), hour_ts_utc) AS standing,
        hour_ts_utc - to_hours(row_number() OVER (
            PARTITION BY location_id, variable, z_score > 0 ORDER BY hour_ts_utc
        )) AS episode
    FROM {{weather_anomalies}}
)
SELECT
    location_id,
    variable,
    min(hour_ts_utc) AS first_hour,
    max(hour_ts_utc) AS last_hour,
    direction,
    count(*) AS flagged_hours,
    first(hour_ts_utc ORDER BY standing) AS peak_hour,
    first(observed_value ORDER BY standing) AS peak_value,
    first(z_score ORDER BY standing) AS peak_z
FROM flags
GROUP BY location_id, variable, direction, episode
