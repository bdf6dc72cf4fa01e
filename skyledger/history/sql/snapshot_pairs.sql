-- Each city-hour of each snapshot and the one before it, with both sides' measures as lists.
WITH files AS (FROM {{snapshot_inventory}} WHERE committed),
versions AS (
    SELECT DISTINCT partition_date, version_no, city_id, hour_ts_utc, ingested_at_utc, [
        temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, weather_code,
        pressure_msl, surface_pressure, cloud_cover, wind_speed_10m, wind_direction_10m
    ] AS newer
    FROM landed_rows JOIN files USING (partition_date, snapshot_path)
)
SELECT *, (SELECT list(measure ORDER BY place) FROM {{expected_units}}) AS names
FROM versions
FULL JOIN (
    SELECT partition_date, version_no + 1 AS version_no, city_id, hour_ts_utc, newer AS older
    FROM versions
) USING (partition_date, version_no, city_id, hour_ts_utc)
JOIN (
    SELECT
        partition_date,
        version_no,
        snapshot_path,
        lag(snapshot_path) OVER (PARTITION BY partition_date ORDER BY version_no) AS previous_path
    FROM files
    QUALIFY previous_path IS NOT NULL
) USING (partition_date, version_no)
