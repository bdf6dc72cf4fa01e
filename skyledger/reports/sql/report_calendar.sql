WITH months AS (
    SELECT
        city_id AS location_id,
        unnest([DATE '2026-07-01', DATE '2026-08-01', DATE '2026-09-01']) AS first_day
    FROM cities
),
cells AS (
    SELECT
        *,
        date_trunc('week', first_day)::DATE AS corner,
        unnest(range(
            date_trunc('week', first_day),
            date_trunc('week', last_day(first_day) + 7),
            INTERVAL 1 DAY
        ))::DATE AS cell_date
    FROM months
)
SELECT
    cells.location_id,
    strftime(first_day, '%Y-%m') AS report_month,
    cell_date,
    ((cell_date - corner) // 7 + 1)::INT AS week_no,
    ((cell_date - corner) % 7 + 1)::INT AS day_of_week,
    month(cell_date) = month(first_day) AS in_month,
    cell_date = '2026-09-14' AS is_today,
    anomaly_count,
    if(anomaly_count IS NULL, 'nodata', 'c' || least((anomaly_count + 1) // 2, 4)) AS heat_class
FROM cells LEFT JOIN {{daily_weather_summary}} AS summary
    ON summary.location_id = cells.location_id AND date_utc = cell_date
    AND month(date_utc) = month(first_day) AND date_utc <= '2026-09-14'
