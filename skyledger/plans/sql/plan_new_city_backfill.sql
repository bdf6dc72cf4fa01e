WITH extended AS {{extended_city_list}},
requests AS (
    WITH cities AS (SELECT *, location_id AS city_id FROM extended) FROM {{request_manifest}}
),
present AS (SELECT partition_date, list(DISTINCT city_id) AS ids FROM weather_observations GROUP BY ALL),
counted AS (
    SELECT requests.*, (len(city_ids) - len(list_intersect(city_ids, coalesce(ids, []))))::INT
        AS missing_cities
    FROM requests LEFT JOIN present USING (partition_date)
),
due AS (FROM counted QUALIFY sum(missing_cities) OVER (PARTITION BY partition_date) > 0)
SELECT
    * EXCLUDE (call_no),
    TIMESTAMPTZ '2026-09-15 00:00:00+00' + to_minutes(
        call_no // 10000 * 1440 + call_no % 10000 // 5000 * 60 + call_no % 5000 // 600
    ) AS send_at
FROM (SELECT *, row_number() OVER (ORDER BY partition_date, batch_no) - 1 AS call_no FROM due)
