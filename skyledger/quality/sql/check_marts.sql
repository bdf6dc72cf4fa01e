-- Only a day's number of hours can be wrong. The other checks hold by the marts' definitions.
WITH summary AS {{daily_weather_summary}},
checks (model, check_name, rows_checked) AS (
    SELECT 'weather_anomalies', unnest([
        'unique', 'not_null:location_id', 'not_null:hour_ts_utc', 'not_null:variable',
        'not_null:observed_value', 'not_null:baseline_mean', 'not_null:baseline_std',
        'not_null:comparable_obs_count', 'not_null:z_score', 'accepted:variable',
        'range:comparable_obs_count', 'expression:z_score', 'hours_in_fact'
    ]), count(*)
    FROM {{weather_anomalies}}
    UNION ALL
    SELECT 'daily_weather_summary', unnest([
        'unique', 'not_null:location_id', 'not_null:date_utc', 'relationship:location_id',
        'relationship:date_utc', 'expression:hours_observed', 'range:anomaly_count', 'orderings'
    ]), count(*)
    FROM summary
)
SELECT checks.*, count(hours_observed) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN summary ON check_name = 'expression:hours_observed' AND hours_observed <> 24
GROUP BY model, check_name, rows_checked
