(
    WITH moment AS (SELECT TIMESTAMPTZ '2026-09-14 05:00:00+00' AS as_of),
    stored_raw AS (FROM weather_observations),
    stored_fact AS {{stg_hourly_observations}}
    FROM {{inspection}}
)
UNION ALL
(
    WITH moment AS (SELECT TIMESTAMPTZ '2026-09-14 12:00:00+00' AS as_of),
    stored_raw AS {{reconciled_raw}},
    stored_fact AS {{reconciled_fact}}
    FROM {{inspection}}
)
