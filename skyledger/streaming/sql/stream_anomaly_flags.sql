SELECT * FROM {{weather_anomalies}}
