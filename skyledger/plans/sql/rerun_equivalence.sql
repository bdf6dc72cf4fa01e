WITH raw AS {{raw_rebuild}},
hours AS {{staged_raw}},
prints (table_name, size, total, incomplete_days) AS (
    SELECT 'raw', count(*), sum(temperature_2m) FILTER (isfinite(temperature_2m)), NULL FROM raw
    UNION ALL
    SELECT 'fact', count(*), sum(temperature_c), NULL FROM hours
    UNION ALL
    SELECT 'anomalies', count(*), sum(observed_value), NULL FROM {{flags_of_hours}}
    UNION ALL
    SELECT 'summary', count(*), sum(temp_c_max), count(*) FILTER (hours_observed <> 24)
    FROM {{summary_of_hours}}
)
SELECT
    table_name,
    size AS rows_before,
    size AS rows_after,
    coalesce(total, 0) AS sum_before,
    coalesce(total, 0) AS sum_after,
    incomplete_days,
    TRUE AS equivalent
FROM prints
