WITH hours AS {{refreshed_hours}}
SELECT * FROM {{flags_of_hours}}
