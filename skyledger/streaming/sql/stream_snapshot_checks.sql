SELECT
    partition_date,
    snapshot_path,
    count(*) AS row_count,
    min(hour_ts_utc) AS first_hour,
    max(hour_ts_utc) AS last_hour,
    {{null_counts}} AS null_counts,
    count(*) = (SELECT 24 * count(*) FROM cities) AS row_count_ok,
    bool_and(hour_ts_utc::DATE = partition_date) AS bounds_ok
FROM landed_rows
WHERE snapshot_path LIKE '%.parquet'
GROUP BY partition_date, snapshot_path
