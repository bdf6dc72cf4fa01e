-- The fact after the restated days of the enclosing statement's `stored_raw` were merged into it.
WITH raw AS (FROM stored_raw),
batch AS (FROM {{staged_raw}} WHERE date_utc IN (SELECT partition_date FROM raw WHERE restated))
SELECT * FROM {{fact_with_batch}}
