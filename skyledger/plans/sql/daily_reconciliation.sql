WITH incoming AS (FROM {{ingest_days}} WHERE partition_date BETWEEN '2026-09-06' AND '2026-09-13'),
raw AS {{raw_with_incoming}},
batch AS (FROM {{staged_raw}} WHERE date_utc IN (SELECT partition_date FROM incoming)),
hours AS {{fact_with_batch}}
SELECT * FROM {{summary_of_hours}}
