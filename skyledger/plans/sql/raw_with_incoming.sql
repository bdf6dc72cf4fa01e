-- The raw table after the enclosing statement's `incoming` rows have replaced their days.
FROM weather_observations ANTI JOIN incoming USING (partition_date)
UNION ALL
FROM incoming
