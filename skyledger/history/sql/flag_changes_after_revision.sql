WITH sides AS (
    SELECT FALSE AS revised, * FROM {{baseline_scores}}
    UNION ALL
    SELECT TRUE, * FROM (WITH hours AS {{refreshed_hours}} FROM {{scores_of_hours}})
),
assessed AS (
    SELECT *, comparable_obs_count >= 14 AND abs(z_score) >= 3 - 1e-9 AS flagged FROM sides
)
SELECT
    location_id,
    hour_ts_utc,
    variable,
    max(if(revised, 'appeared', 'vanished')) FILTER (flagged) AS change_type,
    max(z_score) FILTER (flagged) AS z_score,
    max(observed_value) FILTER (NOT revised) AS value_before,
    max(observed_value) FILTER (revised) AS value_after,
    CASE
        WHEN value_before IS NULL THEN 'new_value'
        WHEN value_after IS NULL THEN 'lost_value'
        WHEN value_before <> value_after THEN 'value_revised'
        ELSE 'baseline_revised'
    END AS cause
FROM assessed
GROUP BY location_id, hour_ts_utc, variable
HAVING count(*) FILTER (flagged) = 1
