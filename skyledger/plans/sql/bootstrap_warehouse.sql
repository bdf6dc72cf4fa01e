SELECT
    nullif(city_id, '') AS location_id,
    nullif(city_name, '') AS city_name,
    nullif(country, '') AS country,
    latitude,
    longitude,
    nullif(timezone, '') AS timezone,
    nullif(climate_zone, '') AS climate_zone
FROM cities
