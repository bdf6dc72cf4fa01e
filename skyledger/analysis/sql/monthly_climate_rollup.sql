SELECT
    level,
    date_trunc('month', date_utc)::DATE AS month_start,
    if(level = 'month', 'all', coalesce(climate_zone, 'unknown')) AS climate_zone,
    if(level = 'country', coalesce(country, 'unknown'), 'all') AS country,
    count(DISTINCT location_id) AS locations,
    count(*) AS hours,
    min(temperature_c) AS temp_c_min,
    if(abs(avg(temperature_c)) <= 1e-9, 0, avg(temperature_c)) AS temp_c_avg,
    max(temperature_c) AS temp_c_max,
    if(abs(sum(precipitation_mm)) <= 1e-9, 0, sum(precipitation_mm)) AS precipitation_mm_sum,
    sum(flags)::BIGINT AS anomaly_count
FROM (SELECT *, unnest(['country', 'zone', 'month']) AS level FROM {{counted_hours}})
WHERE date_utc BETWEEN '2026-07-01' AND '2026-09-20'
GROUP BY 1, 2, 3, 4
