WITH offenders (dimension, missing_value, hour_ts_utc) AS (
    SELECT 'dim_location', city_id, hour_ts_utc
    FROM weather_observations ANTI JOIN cities USING (city_id)
    UNION ALL
    SELECT 'dim_date', strftime(hour_ts_utc, '%Y-%m-%d'), hour_ts_utc
    FROM weather_observations
    WHERE hour_ts_utc::DATE NOT BETWEEN '2026-07-01' AND '2026-09-20'
)
SELECT
    dimension,
    missing_value,
    count(*) AS row_count,
    min(hour_ts_utc) AS first_hour,
    max(hour_ts_utc) AS last_hour
FROM offenders
GROUP BY ALL
