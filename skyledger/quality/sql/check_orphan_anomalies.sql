SELECT location_id, hour_ts_utc, variable, z_score
FROM {{weather_anomalies}} ANTI JOIN {{refreshed_hours}} USING (location_id, hour_ts_utc)
