SELECT
    run_id,
    member.key AS variable,
    member.value ->> '$' AS unit,
    CASE
        WHEN expected_unit IS NULL THEN 'unrequested'
        WHEN lower(member.value ->> '$') = lower(expected_unit) THEN 'expected'
        ELSE 'changed'
    END AS verdict,
    count(*) AS elements,
    count(DISTINCT response_id) AS responses
FROM {{payload_elements}}
JOIN LATERAL json_each(element, '$.hourly_units') AS member ON member.type = 'VARCHAR'
LEFT JOIN {{expected_units}} ON measure = member.key
WHERE json_type(element, '$.hourly_units') = 'OBJECT' AND member.key <> 'time'
GROUP BY ALL
