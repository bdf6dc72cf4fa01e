WITH incoming AS (FROM {{ingest_days}} WHERE partition_date BETWEEN '2026-09-06' AND '2026-09-13')
SELECT *, partition_date IN (SELECT partition_date FROM incoming) AS restated
FROM {{raw_with_incoming}}
