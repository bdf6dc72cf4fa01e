WITH bounds (column_name, low, high) AS (VALUES
    ('temperature_c', -60, 60),
    ('relative_humidity_pct', 0, 100),
    ('precipitation_mm', 0, NULL),
    ('pressure_msl_hpa', 300, 1100),
    ('surface_pressure_hpa', 300, 1100),
    ('cloud_cover_pct', 0, 100),
    ('wind_speed_kmh', 0, 300)
)
SELECT
    location_id,
    hour_ts_utc,
    column_name,
    observed_value,
    CASE
        WHEN observed_value < low THEN 'too_low'
        WHEN observed_value > high THEN 'too_high'
        WHEN column_name = 'weather_code' AND observed_value NOT IN (
            0, 1, 2, 3, 45, 48, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67,
            71, 73, 75, 77, 80, 81, 82, 85, 86, 95, 96, 97, 98, 99
        ) THEN 'not_accepted'
    END AS problem
FROM (
    UNPIVOT {{stg_hourly_observations}}
    ON COLUMNS(* EXCLUDE (location_id, hour_ts_utc, date_utc, is_day, ingested_at_utc))
    INTO NAME column_name VALUE observed_value
) LEFT JOIN bounds USING (column_name)
WHERE problem IS NOT NULL
