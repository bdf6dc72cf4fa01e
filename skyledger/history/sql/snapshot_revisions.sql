SELECT
    partition_date,
    snapshot_path,
    city_id,
    hour_ts_utc,
    previous_path,
    CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed' ELSE 'revised' END
        AS change_type,
    [
        names[i] FOR i IN range(1, 11)
        IF older IS NOT NULL AND newer IS NOT NULL AND older[i] IS DISTINCT FROM newer[i]
    ] AS changed_columns,
    older[1] AS temperature_before,
    newer[1] AS temperature_after
FROM {{snapshot_pairs}}
WHERE older IS DISTINCT FROM newer
