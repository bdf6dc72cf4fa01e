WITH days AS (
    SELECT unnest(range(
        DATE '2026-07-01', timezone('UTC', max(run_started_at))::DATE + 7, INTERVAL 1 DAY
    ))::DATE AS date_day
    FROM ingest_runs
)
SELECT
    date_day,
    strftime(date_day, '%Y')::INT AS year,
    quarter(date_day)::INT AS quarter,
    strftime(date_day, '%m')::INT AS month,
    strftime(date_day, '%B') AS month_name,
    strftime(date_day, '%d')::INT AS day,
    strftime(date_day, '%u')::INT AS day_of_week,
    strftime(date_day, '%A') AS day_name,
    strftime(date_day, '%V')::INT AS week_of_year,
    day_name IN ('Saturday', 'Sunday') AS is_weekend
FROM days
