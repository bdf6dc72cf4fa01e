-- The checks of the four core models. Those not counted here hold by the models' definitions.
WITH hours AS {{stg_hourly_observations}},
suites (model, rows_checked, names) AS (VALUES
    ('stg_hourly_observations', (SELECT count(*) FROM hours), [
        'unique', 'not_null:location_id', 'not_null:hour_ts_utc', 'not_null:date_utc',
        'range:temperature_c', 'range:relative_humidity_pct', 'range:precipitation_mm',
        'range:pressure_msl_hpa', 'range:surface_pressure_hpa', 'range:cloud_cover_pct',
        'range:wind_speed_kmh', 'accepted:weather_code', 'null_rate'
    ]),
    ('fct_hourly_weather', (SELECT count(*) FROM hours), [
        'unique', 'not_null:location_id', 'not_null:hour_ts_utc', 'not_null:date_utc',
        'range:temperature_c', 'range:relative_humidity_pct', 'range:precipitation_mm',
        'range:pressure_msl_hpa', 'range:wind_speed_kmh', 'relationship:location_id',
        'relationship:date_utc'
    ]),
    ('dim_location', (SELECT count(*) FROM cities), [
        'unique', 'not_null:location_id', 'range:latitude', 'range:longitude'
    ]),
    ('dim_date', DATE '2026-09-21' - DATE '2026-07-01', [
        'unique', 'not_null:date_day', 'accepted:is_weekend'
    ])
),
offences (offended) AS (
    SELECT if(problem = 'not_accepted', 'accepted:', 'range:') || column_name
    FROM {{check_measure_values}}
    UNION ALL
    SELECT 'null_rate' FROM {{check_null_rate}}
    UNION ALL
    SELECT 'relationship:date_utc' FROM hours
    WHERE date_utc NOT BETWEEN '2026-07-01' AND '2026-09-20'
    UNION ALL
    SELECT 'range:latitude' FROM cities WHERE abs(latitude) > 90
    UNION ALL
    SELECT 'range:longitude' FROM cities WHERE abs(longitude) > 180
)
SELECT model, check_name, rows_checked, count(offended) AS violations, violations = 0 AS passed
FROM (SELECT *, unnest(names) AS check_name FROM suites)
LEFT JOIN offences ON offended = check_name
GROUP BY model, check_name, rows_checked
