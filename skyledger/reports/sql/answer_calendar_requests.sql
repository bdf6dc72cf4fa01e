WITH summary AS {{daily_weather_summary}},
located AS (
    SELECT
        request_id,
        report_month,
        today,
        coalesce(city_id, (SELECT min(city_id) FROM cities)) AS shown
    FROM {{dated_requests}} LEFT JOIN cities ON city_id = location_id
    WHERE regexp_full_match(report_month, '\d{4}-(0?[1-9]|1[012])') IS NOT FALSE
),
dated AS (
    SELECT *, date_trunc('month', least(today, coalesce(
        try_cast(report_month || '-01' AS DATE),
        (SELECT max(date_utc) FROM summary WHERE location_id = shown)
    )))::DATE AS first_day
    FROM located
),
pages AS (
    SELECT
        request_id,
        shown AS location_id,
        strftime(first_day, '%Y-%m') AS shown_month,
        strftime(first_day - 1, '%Y-%m') AS previous_month,
        if(last_day(first_day) < today, strftime(first_day + 31, '%Y-%m'), NULL) AS next_month,
        list(if(cell <= today, anomaly_count, NULL) ORDER BY cell) AS day_counts
    FROM (SELECT *, first_day + unnest(range(day(last_day(first_day))))::INT AS cell FROM dated)
    LEFT JOIN summary ON summary.location_id = shown AND date_utc = cell
    GROUP BY ALL
)
SELECT request_id, if(shown_month IS NULL, 'rejected', 'ok') AS status, pages.* EXCLUDE (request_id)
FROM report_requests LEFT JOIN pages USING (request_id)
WHERE page = 'calendar'
