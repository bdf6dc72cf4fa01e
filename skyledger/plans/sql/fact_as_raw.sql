-- Raw rows that stage to exactly the enclosing statement's `stored_fact`.
SELECT
    date_utc AS partition_date,
    location_id AS city_id,
    hour_ts_utc,
    temperature_c AS temperature_2m,
    relative_humidity_pct AS relative_humidity_2m,
    apparent_temperature_c AS apparent_temperature,
    precipitation_mm AS precipitation,
    weather_code,
    pressure_msl_hpa AS pressure_msl,
    surface_pressure_hpa AS surface_pressure,
    cloud_cover_pct AS cloud_cover,
    wind_speed_kmh AS wind_speed_10m,
    wind_direction_deg AS wind_direction_10m,
    ingested_at_utc
FROM stored_fact
