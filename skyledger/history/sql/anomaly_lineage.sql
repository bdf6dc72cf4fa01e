WITH hours AS {{stg_hourly_observations}},
fetches AS (
    SELECT
        city_id AS location_id,
        hour_ts_utc,
        arg_max(partition_date, ingested_at_utc) AS partition_date,
        max(ingested_at_utc) AS ingested_at_utc,
        arg_max(source_url, ingested_at_utc) AS source_url,
        count(DISTINCT ingested_at_utc) AS versions,
        timezone('UTC', max(ingested_at_utc))::DATE - hour_ts_utc::DATE < 8 AS provisional
    FROM weather_observations
    GROUP BY city_id, hour_ts_utc
),
unsettled AS (
    FROM {{readings_of_hours}} JOIN fetches USING (location_id, hour_ts_utc) WHERE provisional
)
SELECT
    location_id,
    hour_ts_utc,
    variable,
    z_score,
    fetches.* EXCLUDE (location_id, hour_ts_utc),
    (
        SELECT count(*) FROM unsettled
        WHERE unsettled.location_id = flags.location_id AND unsettled.variable = flags.variable
            AND unsettled.hour_ts_utc::TIME = flags.hour_ts_utc::TIME
            AND flags.hour_ts_utc::DATE - unsettled.hour_ts_utc::DATE BETWEEN 1 AND 30
    ) AS provisional_comparables
FROM {{flags_of_hours}} AS flags JOIN fetches USING (location_id, hour_ts_utc)
