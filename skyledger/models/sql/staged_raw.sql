-- Staging, applied to the rows that the enclosing statement calls `raw`.
WITH newest AS (
    SELECT DISTINCT ON (city_id, hour_ts_utc) *
    FROM raw
    ORDER BY ingested_at_utc DESC, partition_date DESC
),
lit AS (
    SELECT
        newest.*,
        radians(if(isfinite(cities.latitude), cities.latitude, NULL)) AS north,
        radians(-23.44 * cos(radians(360 * (dayofyear(hour_ts_utc) + 10) / 365))) AS tilt,
        radians(
            15 * (hour(hour_ts_utc) + minute(hour_ts_utc) / 60 - 12)
            + if(isfinite(cities.longitude), cities.longitude, NULL)
        ) AS turn
    FROM newest JOIN cities USING (city_id)
)
SELECT
    city_id AS location_id,
    hour_ts_utc,
    hour_ts_utc::DATE AS date_utc,
    (sin(north) * sin(tilt) + cos(north) * cos(tilt) * cos(turn) > 0) IS TRUE AS is_day,
    if(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_c,
    if(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) AS relative_humidity_pct,
    if(isfinite(apparent_temperature), apparent_temperature, NULL) AS apparent_temperature_c,
    if(isfinite(precipitation), precipitation, NULL) AS precipitation_mm,
    weather_code,
    if(isfinite(pressure_msl), pressure_msl, NULL) AS pressure_msl_hpa,
    if(isfinite(surface_pressure), surface_pressure, NULL) AS surface_pressure_hpa,
    if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover_pct,
    if(isfinite(wind_speed_10m), wind_speed_10m, NULL) AS wind_speed_kmh,
    if(isfinite(wind_direction_10m), wind_direction_10m, NULL) AS wind_direction_deg,
    ingested_at_utc
FROM lit
