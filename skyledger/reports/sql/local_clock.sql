-- An expression: `hour_ts_utc` in `zone`.
timezone(zone, timezone('UTC', hour_ts_utc))
