WITH charts AS (
    SELECT
        location_id,
        date_utc,
        list(strftime(hour_ts_utc, '%H:%M') ORDER BY hour_ts_utc) AS utc_labels,
        list(strftime({{local_clock}}, '%H:%M') ORDER BY hour_ts_utc) AS local_labels,
        list(temperature_c ORDER BY hour_ts_utc) AS temperatures,
        list(apparent_temperature_c ORDER BY hour_ts_utc) AS apparent_temperatures,
        list_sort(list_distinct(list(flag_hour))) AS flag_hours
    FROM {{stg_hourly_observations}}
    JOIN {{zoned_cities}} USING (location_id)
    LEFT JOIN (
        SELECT DISTINCT location_id, hour_ts_utc, hour(hour_ts_utc)::INT AS flag_hour
        FROM {{weather_anomalies}}
    ) USING (location_id, hour_ts_utc)
    GROUP BY ALL
),
headed AS (
    SELECT
        summary.*,
        city_name,
        timezone,
        dominant_weather_code AS weather_code,
        dominant_wind_direction_deg AS wind_direction_deg,
        {{code_label}} AS weather_label,
        {{compass_point}} AS dominant_wind
    FROM {{daily_weather_summary}} AS summary JOIN cities ON city_id = location_id
)
SELECT * EXCLUDE (weather_code, wind_direction_deg)
FROM headed JOIN charts USING (location_id, date_utc)
