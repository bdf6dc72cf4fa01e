SELECT
    row_number() OVER (ORDER BY hour_ts_utc DESC, location_id, variable)::INT AS row_no,
    flags.*,
    city_name,
    strftime({{local_clock}}, '%Y-%m-%d %H:%M') AS hour_local,
    {{variable_label}} AS variable_label,
    variable = 'precipitation_mm' AS weak,
    count(*) OVER () AS total,
    min(hour_ts_utc::DATE) OVER () AS first_flag_date,
    max(hour_ts_utc::DATE) OVER () AS last_flag_date
FROM {{weather_anomalies}} AS flags JOIN {{zoned_cities}} USING (location_id)
QUALIFY row_no <= 500
