SELECT
    city_id,
    hour_ts_utc,
    count(*) AS row_count,
    count(DISTINCT ingested_at_utc) AS versions,
    count(DISTINCT partition_date) AS partition_days,
    min(ingested_at_utc) AS first_ingested_at,
    max(ingested_at_utc) AS last_ingested_at
FROM weather_observations
GROUP BY ALL
HAVING row_count > 1
