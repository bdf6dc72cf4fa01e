-- Each element of a body that is an array, with its place from 0.
SELECT
    response_id,
    run_id,
    city_ids,
    source_url,
    unnest(document -> '$[*]') AS element,
    unnest(range(json_array_length(document)::INT))::INT AS place
FROM {{json_responses}}
WHERE json_type(document) = 'ARRAY'
