WITH snapshots AS (
    SELECT
        partition_date,
        snapshot_path,
        count(*) = (SELECT 24 * count(*) FROM cities)
            AND bool_and(hour_ts_utc::DATE = partition_date) AS passes
    FROM landed_rows
    WHERE ends_with(snapshot_path, '.parquet')
    GROUP BY partition_date, snapshot_path
),
verdicts AS (
    SELECT
        partition_date,
        max(snapshot_path) FILTER (passes) AS in_force,
        max(snapshot_path) AS latest,
        count(*) FILTER (NOT passes) AS refusals
    FROM snapshots
    GROUP BY partition_date
),
incoming AS (
    SELECT landed_rows.* EXCLUDE (snapshot_path)
    FROM landed_rows JOIN verdicts USING (partition_date)
    WHERE snapshot_path = in_force
),
held AS (
    SELECT
        partition_date,
        count(*) AS size,
        max(ingested_at_utc) AS last_ingested_at,
        sum(temperature_2m) FILTER (isfinite(temperature_2m)) AS total
    FROM {{raw_with_incoming}}
    GROUP BY partition_date
)
SELECT
    partition_date,
    CASE
        WHEN latest IS NULL THEN 'untouched'
        WHEN in_force IS NULL THEN 'rolled_back'
        WHEN in_force = latest THEN 'replaced'
        ELSE 'fell_back'
    END AS outcome,
    in_force AS snapshot_path,
    coalesce(refusals, 0) AS refused,
    coalesce(size, 0) AS row_count,
    last_ingested_at,
    if(abs(total) > 1e-6, total, 0) AS temperature_sum
FROM (SELECT partition_date FROM weather_observations UNION SELECT partition_date FROM landed_rows)
LEFT JOIN verdicts USING (partition_date)
LEFT JOIN held USING (partition_date)
