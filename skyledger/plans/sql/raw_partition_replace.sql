WITH incoming AS {{raw_rebuild}}
SELECT
    partition_date,
    city_id,
    count(*) AS row_count,
    min(hour_ts_utc) AS first_hour,
    max(hour_ts_utc) AS last_hour,
    max(ingested_at_utc) AS last_ingested_at,
    partition_date IN (SELECT partition_date FROM incoming) AS replaced
FROM {{raw_with_incoming}}
GROUP BY partition_date, city_id
