WITH summary AS {{daily_weather_summary}},
resolved AS (
    SELECT
        request_id,
        city_id AS location_id,
        city_name,
        country,
        timezone,
        CASE WHEN city_id IS NOT NULL THEN coalesce(
            chosen_day, (SELECT max(date_utc) FROM summary WHERE location_id = city_id), today
        ) END AS date_utc
    FROM {{dated_requests}} LEFT JOIN cities ON city_id = location_id AND day_is_real
    WHERE page = 'daily'
)
SELECT
    request_id,
    CASE
        WHEN location_id IS NULL THEN 'not_found' WHEN hours_observed > 0 THEN 'ok' ELSE 'empty'
    END AS status,
    resolved.* EXCLUDE (request_id),
    temp_c_min,
    temp_c_max,
    precipitation_mm_sum,
    hours_observed,
    anomaly_count
FROM resolved LEFT JOIN summary USING (location_id, date_utc)
