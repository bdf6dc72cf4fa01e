-- The daily summary of the enclosing statement's `hours`, from each day's lists of values.
WITH days AS (
    SELECT location_id, date_utc, list(COLUMNS(* EXCLUDE (location_id, date_utc)))
    FROM hours
    WHERE date_utc BETWEEN '2026-07-01' AND '2026-09-20'
    GROUP BY location_id, date_utc
)
SELECT
    location_id,
    date_utc,
    list_min(temperature_c) AS temp_c_min,
    list_max(temperature_c) AS temp_c_max,
    if(abs(list_avg(temperature_c)) <= 1e-9, 0, list_avg(temperature_c)) AS temp_c_avg,
    if(abs(list_avg(apparent_temperature_c)) <= 1e-9, 0, list_avg(apparent_temperature_c))
        AS apparent_c_avg,
    if(abs(list_sum(precipitation_mm)) <= 1e-9, 0, list_sum(precipitation_mm))
        AS precipitation_mm_sum,
    list_avg(wind_speed_kmh) AS wind_kmh_avg,
    list_max(wind_speed_kmh) AS wind_kmh_max,
    list_min([
        {rarity: -bin.value::INT, reading: bin.key}
        FOR bin IN map_entries(list_histogram(wind_direction_deg))
    ]).reading AS dominant_wind_direction_deg,
    list_min(pressure_msl_hpa) AS pressure_msl_hpa_min,
    list_avg(pressure_msl_hpa) AS pressure_msl_hpa_avg,
    list_max(pressure_msl_hpa) AS pressure_msl_hpa_max,
    list_min(relative_humidity_pct) AS humidity_pct_min,
    list_avg(relative_humidity_pct) AS humidity_pct_avg,
    list_max(relative_humidity_pct) AS humidity_pct_max,
    list_avg(cloud_cover_pct) AS cloud_cover_pct_avg,
    list_min([
        {rarity: -bin.value::INT, reading: bin.key}
        FOR bin IN map_entries(list_histogram(weather_code))
    ]).reading AS dominant_weather_code,
    len(hour_ts_utc) AS hours_observed,
    (
        SELECT count(*) FROM {{flags_of_hours}} AS flags
        WHERE flags.location_id = days.location_id AND flags.hour_ts_utc::DATE = days.date_utc
    ) AS anomaly_count
FROM days
