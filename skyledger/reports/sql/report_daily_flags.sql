SELECT
    location_id,
    hour_ts_utc,
    strftime({{local_clock}}, '%Y-%m-%d %H:%M') AS hour_local,
    list(
        printf('%s z %+.1f', {{variable_label}}, round_even(round(z_score * 10, 8), 0) / 10)
        ORDER BY variable
    ) AS notes,
    count(*)::INT AS flag_count,
    bool_or(variable = 'precipitation_mm') AS has_weak
FROM {{weather_anomalies}} JOIN {{zoned_cities}} USING (location_id)
GROUP BY ALL
