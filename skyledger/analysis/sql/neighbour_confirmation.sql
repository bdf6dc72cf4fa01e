WITH hours AS {{stg_hourly_observations}},
flags AS {{flags_of_hours}},
placed AS MATERIALIZED (FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
nearest AS (
    SELECT
        here.city_id AS location_id,
        there.city_id AS neighbour,
        round(2 * 6371 * asin(least(1, sqrt(
            sin(radians(there.latitude - here.latitude) / 2) ^ 2
            + cos(radians(here.latitude)) * cos(radians(there.latitude))
            * sin(radians(there.longitude - here.longitude) / 2) ^ 2
        ))), 6) AS distance
    FROM placed AS here JOIN placed AS there
        ON there.latitude BETWEEN here.latitude - 3 AND here.latitude + 3
    WHERE there.city_id <> here.city_id AND distance <= 300
    QUALIFY row_number() OVER (PARTITION BY here.city_id ORDER BY distance, there.city_id) <= 3
)
SELECT
    location_id,
    hour_ts_utc,
    variable,
    count(neighbour)::INT AS neighbours,
    count(their_value)::INT AS reporting,
    count(*) FILTER (their_score * z_score > 0)::INT AS agreeing,
    CASE WHEN agreeing > 0 THEN 'confirmed' WHEN reporting > 0 THEN 'isolated' ELSE 'unchecked' END
        AS verdict
FROM flags
LEFT JOIN nearest USING (location_id)
LEFT JOIN {{readings_of_hours}} AS readings (neighbour, hour_ts_utc, variable, their_value)
    USING (neighbour, hour_ts_utc, variable)
LEFT JOIN (SELECT location_id, hour_ts_utc, variable, z_score FROM flags)
    AS their_flags (neighbour, hour_ts_utc, variable, their_score)
    USING (neighbour, hour_ts_utc, variable)
GROUP BY location_id, hour_ts_utc, variable
