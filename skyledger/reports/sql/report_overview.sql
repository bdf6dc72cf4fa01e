SELECT DISTINCT ON (location_id)
    location_id,
    city_name,
    country,
    timezone,
    date_utc,
    temp_c_min,
    temp_c_max,
    temp_c_avg,
    dominant_weather_code AS weather_code,
    {{code_label}} AS weather_label,
    {{code_group}} AS weather_group,
    anomaly_count
FROM {{daily_weather_summary}} JOIN cities ON city_id = location_id
ORDER BY date_utc DESC
