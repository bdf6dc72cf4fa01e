SELECT
    partition_date,
    measure,
    count(*) AS row_count,
    count(*) - count(reading) AS null_values,
    count(*) FILTER (NOT isfinite(reading)) AS non_finite_values
FROM weather_observations UNPIVOT INCLUDE NULLS (
    reading FOR measure IN (
        temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, weather_code,
        pressure_msl, surface_pressure, cloud_cover, wind_speed_10m, wind_direction_10m
    )
)
GROUP BY ALL
