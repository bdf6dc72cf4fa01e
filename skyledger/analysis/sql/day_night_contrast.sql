WITH weeks AS (
    SELECT
        location_id,
        date_trunc('week', date_utc)::DATE AS week_start,
        count(*) FILTER (is_day) AS day_hours,
        count(*) FILTER (NOT is_day) AS night_hours,
        avg(temperature_c) FILTER (is_day) AS day_temp_c,
        avg(temperature_c) FILTER (NOT is_day) AS night_temp_c,
        day_temp_c - night_temp_c AS temp_contrast_c,
        sum(precipitation_mm) FILTER (is_day) AS day_precipitation_mm,
        sum(precipitation_mm) FILTER (NOT is_day) AS night_precipitation_mm
    FROM {{stg_hourly_observations}}
    GROUP BY location_id, week_start
)
SELECT
    location_id,
    week_start,
    day_hours,
    night_hours,
    if(abs(COLUMNS('_(c|mm)$')) <= 1e-9, 0, COLUMNS('_(c|mm)$'))
FROM weeks
