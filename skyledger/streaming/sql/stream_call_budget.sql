WITH calls AS (
    SELECT
        *,
        unnest(['minute', 'hour', 'day']) AS period,
        unnest([600, 5000, 10000]) AS allowed
    FROM (SELECT DISTINCT response_id, received_at, status_code FROM archive_responses)
)
SELECT
    period,
    timezone('UTC', date_trunc(period, timezone('UTC', received_at))) AS window_start,
    count(*) AS calls,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) - count(*) FILTER (status_code < 500 AND status_code <> 429) AS transient_failures,
    count(*) / allowed AS budget_used,
    count(*) > allowed AS over_limit
FROM calls
GROUP BY period, window_start, allowed
