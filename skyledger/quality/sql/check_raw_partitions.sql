SELECT
    coalesce(partition_date, due) AS partition_date,
    count(hour_ts_utc) AS row_count,
    (SELECT 24 * count(*) FROM cities) AS expected_rows,
    count(hour_ts_utc) = (SELECT 24 * count(*) FROM cities) AS row_count_ok,
    min(hour_ts_utc) AS first_hour,
    max(hour_ts_utc) AS last_hour,
    bool_and(hour_ts_utc::DATE = partition_date) IS TRUE AS bounds_ok
FROM weather_observations FULL JOIN {{due_days}} ON partition_date = due
GROUP BY 1
