SELECT
    coalesce(country, 'unknown') AS country,
    variable,
    row_number() OVER (
        peers ORDER BY round(abs(z_score), 6) DESC, hour_ts_utc DESC, location_id
    )::INT AS rank_no,
    location_id,
    city_name,
    hour_ts_utc,
    observed_value,
    z_score,
    count(*) OVER peers AS group_flags
FROM {{weather_anomalies}} JOIN cities ON city_id = location_id
WINDOW peers AS (PARTITION BY coalesce(country, 'unknown'), variable)
QUALIFY rank_no <= 10
