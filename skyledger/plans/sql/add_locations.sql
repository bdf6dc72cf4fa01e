WITH records AS {{city_list_scan}},
accepted AS (
    SELECT file_id FROM records
    GROUP BY file_id
    HAVING count(DISTINCT city_id) = count(*) AND max(abs(latitude)) <= 90
        AND max(abs(longitude)) <= 180
)
SELECT DISTINCT ON (city_id)
    city_id AS location_id,
    city_name,
    country,
    latitude,
    longitude,
    timezone,
    climate_zone,
    file_id,
    city_id NOT IN (SELECT city_id FROM weather_observations) AS needs_backfill
FROM (
    FROM cities
    UNION ALL BY NAME
    FROM records JOIN accepted USING (file_id) JOIN city_files USING (file_id)
)
ORDER BY submitted_at DESC NULLS LAST, file_id DESC
