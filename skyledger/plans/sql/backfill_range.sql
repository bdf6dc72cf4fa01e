WITH incoming AS (FROM {{ingest_days}} WHERE partition_date BETWEEN '2026-08-08' AND '2026-08-12'),
raw AS {{raw_with_incoming}},
batch AS (FROM {{staged_raw}} WHERE (SELECT count(DISTINCT partition_date) FROM incoming) = 5)
SELECT * FROM {{fact_with_batch}}
