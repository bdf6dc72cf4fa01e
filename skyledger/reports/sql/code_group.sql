-- An expression: the broad kind of the WMO `weather_code`.
CASE
    WHEN weather_code IN (0, 1) THEN 'sun'
    WHEN weather_code = 2 THEN 'sun-cloud'
    WHEN weather_code = 3 THEN 'cloud'
    WHEN weather_code IN (45, 48) THEN 'fog'
    WHEN weather_code BETWEEN 51 AND 57 THEN 'drizzle'
    WHEN weather_code BETWEEN 61 AND 67 OR weather_code IN (80, 81, 82) THEN 'rain'
    WHEN weather_code BETWEEN 71 AND 77 OR weather_code IN (85, 86) THEN 'snow'
    WHEN weather_code >= 95 THEN 'storm'
    ELSE 'unknown'
END
