SELECT
    city_id,
    raw.latitude AS grid_latitude,
    raw.longitude AS grid_longitude,
    count(*) AS row_count,
    min(partition_date) AS first_day,
    max(partition_date) AS last_day,
    CASE WHEN isfinite(raw.latitude + raw.longitude + cities.latitude + cities.longitude)
        THEN 2 * 6371 * asin(least(1, sqrt(
            sin(radians(raw.latitude - cities.latitude) / 2) ^ 2
            + cos(radians(raw.latitude)) * cos(radians(cities.latitude))
            * sin(radians(raw.longitude - cities.longitude) / 2) ^ 2
        )))
    END AS offset_km
FROM weather_observations AS raw JOIN cities USING (city_id)
GROUP BY ALL
