WITH missing AS (
    SELECT
        *,
        hour_ts_utc - to_hours(row_number() OVER (PARTITION BY city_id ORDER BY hour_ts_utc)) AS gap
    FROM (
        SELECT
            city_id,
            unnest(range(TIMESTAMP '2026-07-01', TIMESTAMP '2026-09-14', INTERVAL 1 HOUR))
                AS hour_ts_utc
        FROM cities
    ) ANTI JOIN weather_observations USING (city_id, hour_ts_utc)
)
SELECT
    city_id AS location_id,
    min(hour_ts_utc) AS gap_start,
    max(hour_ts_utc) AS gap_end,
    count(*) AS missing_hours
FROM missing
GROUP BY city_id, gap
