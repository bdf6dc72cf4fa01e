WITH assessed AS (
    SELECT location_id, variable, CASE
        WHEN comparable_obs_count < 14 THEN 'thin'
        WHEN baseline_std = 0 THEN 'constant'
        WHEN z_score >= 3 - 1e-9 THEN 'high'
        WHEN -z_score >= 3 - 1e-9 THEN 'low'
        ELSE 'normal'
    END AS verdict
    FROM {{baseline_scores}}
)
SELECT
    location_id,
    variable,
    size AS hours,
    size - count(verdict) AS null_hours,
    count(*) FILTER (verdict = 'thin') AS thin_hours,
    count(*) FILTER (verdict = 'constant') AS constant_hours,
    count(*) FILTER (verdict = 'high') AS high_flags,
    count(*) FILTER (verdict = 'low') AS low_flags,
    count(*) FILTER (verdict = 'normal') AS normal_hours,
    avg((verdict <> 'normal')::INT) FILTER (verdict IN ('high', 'low', 'normal')) AS flag_rate
FROM (
    SELECT
        city_id AS location_id,
        count(DISTINCT hour_ts_utc) AS size,
        unnest(['temperature_c', 'precipitation_mm', 'wind_speed_kmh', 'surface_pressure_hpa'])
            AS variable
    FROM cities LEFT JOIN weather_observations USING (city_id)
    GROUP BY city_id
) LEFT JOIN assessed USING (location_id, variable)
GROUP BY location_id, variable, size
