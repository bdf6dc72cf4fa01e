WITH elements AS (
    SELECT
        *,
        element ->> '$.hourly.time[*]' AS times,
        '-?\d[-+.\deE]*|"[+-]?(\d+\.?\d*|\.\d+)"' AS number,
        [json_extract(element, '$.hourly.' || m.measure) FOR m IN measures] AS series
    FROM {{payload_elements}} JOIN (
        SELECT *, (SELECT list(units) FROM {{expected_units}} AS units) AS measures FROM ingest_runs
    ) USING (run_id)
),
faults AS (
    SELECT
        response_id,
        place,
        CASE
            WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 3
            WHEN json_type(element, ['$.hourly', '$.hourly_units'])
                IS DISTINCT FROM ['OBJECT', 'OBJECT'] THEN 4
            WHEN [lower(element -> 'hourly_units' ->> m.measure) FOR m IN measures]
                IS DISTINCT FROM [lower(m.expected_unit) FOR m IN measures] THEN 5
            WHEN len(times) <> 24 OR 24 <> len([
                t FOR t IN times IF len(t) = 16 AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL
            ]) THEN 6
            WHEN times <> [printf('%sT%02d:00', partition_date::TEXT, h) FOR h IN range(24)] THEN 7
            WHEN len([s FOR s IN series IF json_array_length(s) = 24]) < 10 THEN 8
            WHEN (
                regexp_full_match(element -> 'latitude', number)
                AND regexp_full_match(element -> 'longitude', number)
            ) IS NOT TRUE THEN 9
            WHEN NOT list_bool_and([
                regexp_full_match(coalesce(v::TEXT, 'null'), 'null|' || number)
                FOR v IN flatten([json_extract(s, '$[*]') FOR s IN series])
            ]) THEN 10
        END AS rule
    FROM elements
),
verdicts AS (
    SELECT
        response_id,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 1
            WHEN json_array_length(document) <> len(city_ids) THEN 2
            ELSE rule
        END AS failed_rule,
        if(failed_rule > 2, place, NULL) AS failed_position,
        city_ids[failed_position + 1] AS failed_city_id
    FROM {{json_responses}}
    JOIN ingest_runs USING (run_id)
    LEFT JOIN (
        SELECT DISTINCT ON (response_id) * FROM faults WHERE rule IS NOT NULL ORDER BY place
    ) USING (response_id)
)
SELECT response_id, failed_rule IS NULL AS accepted, * EXCLUDE (response_id) FROM verdicts
