-- Every reading of the enclosing statement's `hours` against the list of its comparables.
WITH gathered AS (
    SELECT
        *,
        coalesce(list(observed_value) OVER (
            PARTITION BY location_id, variable, hour(hour_ts_utc)
            ORDER BY hour_ts_utc
            RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ), []) AS earlier
    FROM {{readings_of_hours}}
),
described AS (
    SELECT
        *,
        list_avg(earlier) AS mean,
        CASE
            WHEN len(earlier) < 2 THEN NULL
            WHEN list_min(earlier) = list_max(earlier) THEN 0
            ELSE list_stddev_samp(earlier)
        END AS spread,
        if(spread > 0, (observed_value - mean) / spread, NULL) AS score
    FROM gathered
)
SELECT
    location_id,
    hour_ts_utc,
    variable,
    observed_value,
    if(abs(mean) <= 1e-9, 0, mean) AS baseline_mean,
    spread AS baseline_std,
    len(earlier) AS comparable_obs_count,
    if(abs(score) <= 1e-9, 0, score) AS z_score
FROM described
