WITH known AS (
    FROM landed_rows
    WHERE snapshot_path LIKE '%.parquet'
    QUALIFY max(ingested_at_utc) OVER (PARTITION BY partition_date, snapshot_path)
        <= TIMESTAMPTZ '2026-09-11 12:00:00+00'
),
raw AS (FROM known QUALIFY snapshot_path = max(snapshot_path) OVER (PARTITION BY partition_date))
SELECT *
FROM {{staged_raw}} JOIN (
    SELECT
        city_id AS location_id,
        hour_ts_utc,
        last(snapshot_path ORDER BY ingested_at_utc, partition_date) AS snapshot_path
    FROM raw
    GROUP BY ALL
) USING (location_id, hour_ts_utc)
