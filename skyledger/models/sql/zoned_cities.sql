-- The cities by location id, with the time zone that can be converted to.
SELECT city_id AS location_id, cities.*, zones.name AS zone
FROM cities LEFT JOIN pg_timezone_names() AS zones ON zones.name = cities.timezone
