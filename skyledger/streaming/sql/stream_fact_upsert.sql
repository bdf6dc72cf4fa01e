SELECT * FROM {{stg_hourly_observations}}
