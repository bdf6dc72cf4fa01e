WITH days AS (
    SELECT
        due,
        count(*) FILTER (committed) AS snapshots,
        CASE
            WHEN snapshots > 0 THEN 'landed'
            WHEN count(committed) > 0 THEN 'unfinished'
            WHEN due IN (SELECT partition_date FROM weather_observations) THEN 'raw_only'
            ELSE 'missing'
        END AS status
    FROM {{due_days}} LEFT JOIN {{snapshot_inventory}} ON partition_date = due
    GROUP BY due
),
turns AS (SELECT *, status IS DISTINCT FROM lag(status) OVER (ORDER BY due) AS turn FROM days)
SELECT
    min(due) AS first_day,
    max(due) AS last_day,
    status,
    count(*)::INT AS day_count,
    sum(snapshots)::BIGINT AS snapshots
FROM (SELECT *, sum(turn::INT) OVER (ORDER BY due) AS stretch FROM turns)
GROUP BY stretch, status
