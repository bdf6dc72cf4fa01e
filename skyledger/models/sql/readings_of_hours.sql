-- The non-null scored values of the enclosing statement's `hours`, one per row.
SELECT location_id, hour_ts_utc, variable, observed_value
FROM hours UNPIVOT (
    observed_value FOR variable
    IN (temperature_c, precipitation_mm, wind_speed_kmh, surface_pressure_hpa)
)
