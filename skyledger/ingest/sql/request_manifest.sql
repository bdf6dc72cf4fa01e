WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY list_position, city_id) - 1 AS place FROM cities
)
SELECT
    due AS partition_date,
    place // 8 AS batch_no,
    list(city_id ORDER BY place) AS city_ids,
    concat(
        'https://history.skydata.example/v1/archive',
        '?latitude=', string_agg(latitude::TEXT, '%2C' ORDER BY place),
        '&longitude=', string_agg(longitude::TEXT, '%2C' ORDER BY place),
        '&hourly=', (SELECT string_agg(measure, '%2C' ORDER BY place) FROM {{expected_units}}),
        '&start_date=', due, '&end_date=', due, '&timezone=UTC'
    ) AS source_url
FROM (SELECT *, unnest((SELECT list(due) FROM {{due_days}})) AS due FROM numbered)
GROUP BY due, batch_no
