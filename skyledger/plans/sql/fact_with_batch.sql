-- The starting fact after the enclosing statement's `batch` has been merged into it.
FROM {{stg_hourly_observations}} ANTI JOIN batch USING (location_id, hour_ts_utc)
UNION ALL
FROM batch
