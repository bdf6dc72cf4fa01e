WITH raw AS {{raw_rebuild}},
batch AS (FROM {{staged_raw}} WHERE date_utc BETWEEN '2026-08-20' AND '2026-09-10')
SELECT * FROM {{fact_with_batch}}
