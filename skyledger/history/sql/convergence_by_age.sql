WITH changes AS (
    SELECT
        (timezone('UTC', ingested_at_utc)::DATE - partition_date)::INT AS age_days,
        unnest(names) AS measure,
        abs(unnest(newer) - unnest(older)) AS step
    FROM {{snapshot_pairs}}
    WHERE older IS NOT NULL AND newer IS NOT NULL
)
SELECT
    age_days,
    measure,
    count(*) FILTER (isfinite(step)) AS pairs,
    count(*) FILTER (isfinite(step) AND step > 0) AS changed,
    avg(step) FILTER (isfinite(step) AND measure <> 'weather_code') AS mean_abs_change,
    max(step) FILTER (isfinite(step) AND measure <> 'weather_code') AS max_abs_change
FROM changes
GROUP BY ALL
