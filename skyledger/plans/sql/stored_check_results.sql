-- All checks of a warehouse that holds the enclosing statement's `stored_raw` and `stored_fact`.
(
    WITH weather_observations AS (FROM stored_raw)
    FROM {{core_check_results}} WHERE model = 'stg_hourly_observations'
)
UNION ALL
(
    WITH weather_observations AS {{fact_as_raw}}
    FROM {{core_check_results}} WHERE model <> 'stg_hourly_observations'
    UNION ALL
    FROM {{check_marts}}
)
