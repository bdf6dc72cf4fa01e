-- The ten measures in table order, with the units they must arrive in.
SELECT * FROM (VALUES
    (1, 'temperature_2m', '°C'),
    (2, 'relative_humidity_2m', '%'),
    (3, 'apparent_temperature', '°C'),
    (4, 'precipitation', 'mm'),
    (5, 'weather_code', 'wmo code'),
    (6, 'pressure_msl', 'hPa'),
    (7, 'surface_pressure', 'hPa'),
    (8, 'cloud_cover', '%'),
    (9, 'wind_speed_10m', 'km/h'),
    (10, 'wind_direction_10m', '°')
) AS units (place, measure, expected_unit)
