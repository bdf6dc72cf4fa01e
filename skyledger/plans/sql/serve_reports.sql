WITH stored_fact AS {{fact_upsert}},
distinct_requests AS (
    SELECT
        min(request_id) AS request_id,
        TIMESTAMPTZ '2026-09-14 00:00:00+00' AS requested_at,
        * EXCLUDE (request_id, requested_at)
    FROM report_requests
    GROUP BY ALL
),
lines AS (
    WITH weather_observations AS {{fact_as_raw}},
    report_requests AS (FROM distinct_requests),
    newest AS (
        SELECT DISTINCT ON (location_id)
            location_id, date_utc, temp_c_avg AS temperature_c, anomaly_count AS flags
        FROM {{daily_weather_summary}}
        ORDER BY date_utc DESC
    ),
    day_lines AS (
        SELECT location_id, date_utc, hour_ts_utc, temperature_c, count(variable) AS flags
        FROM stored_fact LEFT JOIN {{weather_anomalies}} USING (location_id, hour_ts_utc)
        GROUP BY ALL
    )
    SELECT
        request_id,
        'ok' AS status,
        count(newest.location_id) OVER (PARTITION BY request_id ORDER BY newest.location_id) AS row_no,
        newest.*
    FROM report_requests LEFT JOIN newest ON true
    WHERE page = 'overview'
    UNION ALL BY NAME
    SELECT
        request_id,
        status,
        count(hour_ts_utc) OVER (PARTITION BY request_id ORDER BY hour_ts_utc) AS row_no,
        day_lines.*
    FROM {{answer_daily_requests}} AS asked
    LEFT JOIN day_lines
        ON status = 'ok' AND day_lines.location_id = asked.location_id
            AND day_lines.date_utc = asked.date_utc
    UNION ALL BY NAME
    SELECT *, nullif(total, 0) AS flags, hour_ts_utc::DATE AS date_utc
    FROM {{answer_explorer_requests}}
    UNION ALL BY NAME
    SELECT
        request_id,
        status,
        location_id,
        row_no,
        (shown_month || '-01')::DATE + row_no::INT - 1 AS date_utc,
        day_counts[row_no] AS flags
    FROM (
        SELECT *, unnest(coalesce(generate_series(1, len(day_counts)), [0])) AS row_no
        FROM {{answer_calendar_requests}}
    )
)
SELECT
    request_id,
    row_no::INT AS row_no,
    page,
    status,
    lines.location_id,
    date_utc,
    hour_ts_utc,
    temperature_c,
    lines.variable,
    z_score,
    flags
FROM lines JOIN distinct_requests USING (request_id)
