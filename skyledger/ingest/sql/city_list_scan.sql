WITH lines AS (
    SELECT
        file_id,
        [
            [
                if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_split_to_array(coalesce(content, ''), '\r?\n') IF line <> ''
        ] AS cells
    FROM city_files
),
records AS (
    SELECT
        file_id,
        (line - 1)::INT AS record_no,
        nullif(cells[line][list_position(cells[1], 'city_id')], '') AS city_id,
        nullif(cells[line][list_position(cells[1], 'city_name')], '') AS city_name,
        nullif(cells[line][list_position(cells[1], 'country')], '') AS country,
        cells[line][list_position(cells[1], 'latitude')] AS latitude,
        cells[line][list_position(cells[1], 'longitude')] AS longitude,
        nullif(cells[line][list_position(cells[1], 'timezone')], '') AS timezone,
        nullif(cells[line][list_position(cells[1], 'climate_zone')], '') AS climate_zone
    FROM (SELECT *, unnest(generate_series(2, len(cells))) AS line FROM lines)
),
files AS (
    SELECT
        file_id,
        CASE
            WHEN len(cells) < 2 THEN 'empty'
            WHEN NOT list_has_all(cells[1], [
                'city_id', 'city_name', 'country', 'latitude', 'longitude', 'timezone',
                'climate_zone'
            ]) THEN 'missing_column'
            WHEN file_id IN (
                SELECT file_id FROM records
                WHERE NOT regexp_full_match(
                    concat(latitude, ';', longitude, ';'), '( *[+-]?(\d+\.?\d*|\.\d+) *;){2}'
                )
            ) THEN 'bad_coordinate'
        END AS error
    FROM lines
)
SELECT
    files.file_id,
    coalesce(record_no, 0) AS record_no,
    city_id,
    city_name,
    country,
    try_cast(latitude AS DOUBLE) AS latitude,
    try_cast(longitude AS DOUBLE) AS longitude,
    timezone,
    climate_zone,
    error
FROM files LEFT JOIN records ON records.file_id = files.file_id AND error IS NULL
