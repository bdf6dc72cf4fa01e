WITH snapshots AS (FROM landed_rows WHERE snapshot_path LIKE '%.parquet'),
days AS (
    SELECT
        due AS date_utc,
        (SELECT count(DISTINCT snapshot_path) FROM snapshots WHERE partition_date = due)
            AS snapshots,
        (SELECT count(*) FROM weather_observations WHERE partition_date = due) AS raw_rows,
        (SELECT count(*) FROM {{stg_hourly_observations}} WHERE date_utc = due) AS fact_rows,
        (SELECT count(*) FROM {{daily_weather_summary}} WHERE date_utc = due) AS summary_rows,
        (SELECT count(*) FROM {{weather_anomalies}} WHERE hour_ts_utc::DATE = due) AS flags,
        (SELECT max(ingested_at_utc) FROM {{raw_rebuild}} WHERE partition_date = due)
            > (SELECT max(ingested_at_utc) FROM weather_observations WHERE partition_date = due)
            AS newer,
        (SELECT count(*) FROM cities) AS listed
    FROM {{due_days}}
)
SELECT
    * EXCLUDE (newer, listed),
    snapshots > 0 AND (raw_rows = 0 OR newer) AS raw_behind,
    raw_rows = 24 * listed AND fact_rows = 24 * listed AND summary_rows = listed AS complete
FROM days
