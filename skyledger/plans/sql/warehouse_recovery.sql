WITH raw AS {{raw_rebuild}}, hours AS {{staged_raw}}
SELECT * FROM {{summary_of_hours}}
