WITH hourly AS (
    SELECT *, element -> 'hourly' AS series, unnest(range(24)) AS i
    FROM {{payload_elements}}
    WHERE response_id IN (SELECT response_id FROM {{payload_validate}} WHERE accepted)
)
SELECT
    response_id,
    partition_date,
    city_ids[place + 1] AS city_id,
    strptime(series -> 'time' ->> i, '%Y-%m-%dT%H:%M') AS hour_ts_utc,
    (series -> 'temperature_2m' ->> i)::DOUBLE AS temperature_2m,
    (series -> 'relative_humidity_2m' ->> i)::DOUBLE AS relative_humidity_2m,
    (series -> 'apparent_temperature' ->> i)::DOUBLE AS apparent_temperature,
    (series -> 'precipitation' ->> i)::DOUBLE AS precipitation,
    try_cast(trunc((series -> 'weather_code' ->> i)::DOUBLE) AS INT) AS weather_code,
    (series -> 'pressure_msl' ->> i)::DOUBLE AS pressure_msl,
    (series -> 'surface_pressure' ->> i)::DOUBLE AS surface_pressure,
    (series -> 'cloud_cover' ->> i)::DOUBLE AS cloud_cover,
    (series -> 'wind_speed_10m' ->> i)::DOUBLE AS wind_speed_10m,
    (series -> 'wind_direction_10m' ->> i)::DOUBLE AS wind_direction_10m,
    (element ->> 'latitude')::DOUBLE AS latitude,
    (element ->> 'longitude')::DOUBLE AS longitude,
    run_started_at AS ingested_at_utc,
    source_url
FROM hourly JOIN ingest_runs USING (run_id)
