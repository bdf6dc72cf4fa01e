WITH raw AS (FROM weather_observations)
SELECT * FROM {{staged_raw}}
