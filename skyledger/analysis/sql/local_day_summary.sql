SELECT
    location_id,
    local_date,
    min(temperature_c) AS temp_c_min,
    max(temperature_c) AS temp_c_max,
    if(abs(avg(temperature_c)) <= 1e-9, 0, avg(temperature_c)) AS temp_c_avg,
    if(abs(sum(precipitation_mm)) <= 1e-9, 0, sum(precipitation_mm)) AS precipitation_mm_sum,
    count(*) AS hours_observed,
    len([
        hour_ts_utc FOR hour_ts_utc IN range(local_date - 1, local_date + 2, INTERVAL 1 HOUR)
        IF {{local_clock}}::DATE = local_date
    ])::INT AS hours_expected,
    sum(flags)::BIGINT AS anomaly_count
FROM (SELECT * EXCLUDE (hour_ts_utc), {{local_clock}}::DATE AS local_date FROM {{counted_hours}})
WHERE zone IS NOT NULL
GROUP BY location_id, local_date, zone
