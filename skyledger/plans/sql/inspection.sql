-- An inspection of the enclosing statement's `stored_raw` and `stored_fact` at its `moment`.
WITH days AS (WITH weather_observations AS (FROM stored_raw) FROM {{check_raw_partitions}}),
age AS (
    SELECT min(epoch(as_of) - epoch(ingested_at_utc)) / 3600 AS elapsed
    FROM stored_raw JOIN moment ON ingested_at_utc <= as_of
),
findings (check_name, subject, observed, status) AS (
    SELECT 'freshness', 'raw', elapsed, if(elapsed < 36, 'pass', if(elapsed < 48, 'warn', 'fail'))
    FROM age
    UNION ALL
    SELECT 'row_count', partition_date::TEXT, row_count, if(row_count_ok, 'pass', 'fail') FROM days
    UNION ALL
    SELECT
        'day_bounds',
        partition_date::TEXT,
        count(*) FILTER (hour_ts_utc::DATE <> partition_date),
        if(bounds_ok, 'pass', 'fail')
    FROM days LEFT JOIN stored_raw USING (partition_date)
    GROUP BY partition_date, bounds_ok
    UNION ALL
    SELECT 'model_checks', model, count(*) FILTER (NOT passed), if(bool_and(passed), 'pass', 'fail')
    FROM {{stored_check_results}}
    GROUP BY model
)
SELECT (FROM moment) AS as_of, *, bool_and(status <> 'fail') OVER () AS healthy FROM findings
