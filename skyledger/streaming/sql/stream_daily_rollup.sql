SELECT
    location_id,
    date_utc,
    count(*) AS hours_observed,
    min(temperature_c) AS temp_c_min,
    max(temperature_c) AS temp_c_max,
    if(abs(avg(temperature_c)) <= 1e-9, 0, avg(temperature_c)) AS temp_c_avg,
    if(abs(sum(precipitation_mm)) <= 1e-9, 0, sum(precipitation_mm)) AS precipitation_mm_sum,
    max(wind_speed_kmh) AS wind_kmh_max
FROM {{stg_hourly_observations}}
GROUP BY location_id, date_utc
