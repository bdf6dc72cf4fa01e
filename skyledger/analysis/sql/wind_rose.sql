WITH winds AS (
    SELECT location_id, {{compass_point}} AS compass_point, wind_speed_kmh
    FROM {{stg_hourly_observations}}
    WHERE wind_direction_deg IS NOT NULL AND wind_speed_kmh BETWEEN 0 AND 300
)
SELECT
    location_id,
    compass_point,
    count(wind_speed_kmh) AS hours,
    count(wind_speed_kmh) / total AS share,
    avg(wind_speed_kmh) AS wind_kmh_avg,
    max(wind_speed_kmh) AS wind_kmh_max
FROM (
    SELECT location_id, count(*) AS total, unnest({{compass_points}}) AS compass_point
    FROM winds
    GROUP BY location_id
) LEFT JOIN winds USING (location_id, compass_point)
GROUP BY location_id, compass_point, total
