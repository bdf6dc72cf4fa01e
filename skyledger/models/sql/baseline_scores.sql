WITH hours AS {{stg_hourly_observations}}
SELECT * FROM {{scores_of_hours}}
