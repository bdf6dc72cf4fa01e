WITH asked AS (
    SELECT
        *,
        range_is_real
        AND (z_sign IN ('any', 'high', 'low')) IS NOT FALSE
        AND (variable IN (
            'temperature_c', 'precipitation_mm', 'wind_speed_kmh', 'surface_pressure_hpa'
        )) IS NOT FALSE AS well_formed
    FROM {{dated_requests}}
    WHERE page = 'explorer'
),
pages AS (
    SELECT
        request_id,
        flags.*,
        row_number() OVER (
            PARTITION BY request_id ORDER BY hour_ts_utc DESC, flags.location_id, flags.variable
        ) AS place,
        count(*) OVER (PARTITION BY request_id) AS matches
    FROM asked JOIN {{weather_anomalies}} AS flags ON well_formed AND (
        flags.location_id = asked.location_id
        AND flags.variable = asked.variable
        AND hour_ts_utc::DATE >= first_day
        AND hour_ts_utc::DATE <= last_day
        AND z_sign <> if(z_score > 0, 'low', 'high')
    ) IS NOT FALSE
    QUALIFY place <= 500
)
SELECT
    request_id,
    coalesce(place, 0)::INT AS row_no,
    if(well_formed, 'ok', 'rejected') AS status,
    if(well_formed, coalesce(matches, 0), NULL) AS total,
    pages.location_id,
    hour_ts_utc,
    pages.variable,
    z_score
FROM asked LEFT JOIN pages USING (request_id)
