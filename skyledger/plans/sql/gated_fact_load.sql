WITH days AS (
    SELECT
        due AS date_utc,
        row_count_ok,
        bounds_ok,
        (SELECT count(*) FROM {{check_measure_values}} WHERE hour_ts_utc::DATE = due) AS bad_values,
        (SELECT count(*) FROM {{check_null_rate}} WHERE date_utc = due) AS null_rate_failures,
        (SELECT count(*) FROM {{stg_hourly_observations}} WHERE date_utc = due) AS staged
    FROM {{due_days}} JOIN {{check_raw_partitions}} ON partition_date = due
)
SELECT
    * EXCLUDE (staged),
    row_count_ok AND bounds_ok AND bad_values + null_rate_failures = 0 AS published,
    if(published, staged, 0) AS rows_published,
    if(published, 0, staged) AS rows_held
FROM days
