SELECT
    location_id,
    weather_code,
    {{code_label}} AS weather_label,
    {{code_group}} AS weather_group,
    count(*) AS hours
FROM {{stg_hourly_observations}}
GROUP BY location_id, weather_code
