-- An aggregate: the nulls of each raw measure, in table order.
[
    count(*) - count(temperature_2m),
    count(*) - count(relative_humidity_2m),
    count(*) - count(apparent_temperature),
    count(*) - count(precipitation),
    count(*) - count(weather_code),
    count(*) - count(pressure_msl),
    count(*) - count(surface_pressure),
    count(*) - count(cloud_cover),
    count(*) - count(wind_speed_10m),
    count(*) - count(wind_direction_10m)
]
