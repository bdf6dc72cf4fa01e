SELECT
    location_id,
    hour_ts_utc,
    strftime({{local_clock}}, '%H:%M') AS local_time,
    coalesce(printf('%.1f', temperature_c), 'n/a') AS temperature,
    coalesce(printf('%.1f', apparent_temperature_c), 'n/a') AS apparent,
    coalesce(printf('%.1f', precipitation_mm), 'n/a') AS precipitation,
    coalesce(printf('%.0f', relative_humidity_pct), 'n/a') AS humidity,
    coalesce(printf('%.1f', wind_speed_kmh), 'n/a') AS wind_speed,
    {{compass_point}} AS wind_direction,
    coalesce(printf('%.1f', pressure_msl_hpa), 'n/a') AS pressure,
    coalesce(printf('%.0f', cloud_cover_pct), 'n/a') AS cloud,
    weather_code
FROM {{stg_hourly_observations}} JOIN {{zoned_cities}} USING (location_id)
