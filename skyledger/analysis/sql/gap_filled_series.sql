WITH staged AS {{stg_hourly_observations}},
readings AS (
    SELECT location_id, hour_ts_utc, measure, reading
    FROM staged UNPIVOT (reading FOR measure IN (COLUMNS('_(c|pct|hpa|kmh)$')))
),
usable AS (
    SELECT readings.*
    FROM readings
    ANTI JOIN {{check_measure_values}} AS bad
        ON (bad.location_id, bad.hour_ts_utc, column_name)
            = (readings.location_id, readings.hour_ts_utc, measure)
    ANTI JOIN {{stuck_readings}} AS stuck
        ON stuck.location_id = readings.location_id AND variable = measure
            AND readings.hour_ts_utc BETWEEN first_hour AND last_hour
    WHERE readings.hour_ts_utc::DATE IN (FROM {{due_days}})
),
paired AS (
    SELECT
        *,
        lead(reading) OVER series AS next_reading,
        date_diff('hour', hour_ts_utc, lead(hour_ts_utc) OVER series) AS width
    FROM usable
    WINDOW series AS (PARTITION BY location_id, measure ORDER BY hour_ts_utc)
),
points AS (
    SELECT
        location_id,
        hour_ts_utc + to_hours(step) AS hour_ts_utc,
        measure,
        step,
        if(step = 0, reading, reading + (next_reading - reading) * step / width) AS point
    FROM (SELECT *, unnest(range(if(width <= 7, width, 1))) AS step FROM paired)
),
grid AS (
    SELECT
        city_id AS location_id,
        unnest(range(TIMESTAMP '2026-07-01', TIMESTAMP '2026-09-14', INTERVAL 1 HOUR)) AS hour_ts_utc
    FROM cities
)
SELECT
    location_id,
    hour_ts_utc,
    count(date_utc) > 0 AS observed,
    max(point) FILTER (measure = 'temperature_c') AS temperature_c,
    max(point) FILTER (measure = 'relative_humidity_pct') AS relative_humidity_pct,
    max(point) FILTER (measure = 'apparent_temperature_c') AS apparent_temperature_c,
    max(point) FILTER (measure = 'pressure_msl_hpa') AS pressure_msl_hpa,
    max(point) FILTER (measure = 'surface_pressure_hpa') AS surface_pressure_hpa,
    max(point) FILTER (measure = 'cloud_cover_pct') AS cloud_cover_pct,
    max(point) FILTER (measure = 'wind_speed_kmh') AS wind_speed_kmh,
    coalesce(list(measure ORDER BY measure) FILTER (step > 0), []) AS filled_columns
FROM grid
LEFT JOIN staged USING (location_id, hour_ts_utc)
LEFT JOIN points USING (location_id, hour_ts_utc)
GROUP BY location_id, hour_ts_utc
