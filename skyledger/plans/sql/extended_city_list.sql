-- The city list after the accepted city files, with each city's place in it.
WITH records AS {{city_list_scan}},
accepted AS (
    SELECT file_id FROM records
    GROUP BY file_id
    HAVING count(DISTINCT city_id) = count(*) AND max(abs(latitude)) <= 90
        AND max(abs(longitude)) <= 180
),
firsts AS (
    SELECT city_id, min((submitted_at, file_id, record_no)) AS first_record
    FROM records JOIN accepted USING (file_id) JOIN city_files USING (file_id)
    GROUP BY city_id
)
SELECT
    listed.* EXCLUDE (file_id, needs_backfill),
    row_number() OVER (ORDER BY cities.list_position NULLS LAST, cities.city_id, first_record) - 1
        AS list_position
FROM {{add_locations}} AS listed
LEFT JOIN cities ON cities.city_id = location_id
LEFT JOIN firsts ON firsts.city_id = location_id
