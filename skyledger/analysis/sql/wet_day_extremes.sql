WITH wet AS (
    SELECT location_id, date_utc, round(sum(precipitation_mm), 6) AS total_mm
    FROM {{stg_hourly_observations}}
    WHERE precipitation_mm > 0
    GROUP BY ALL
    HAVING total_mm > 0
)
SELECT
    wet.*,
    count(*) AS wet_days,
    list_sort(list(earlier.total_mm))[(95 * count(*) + 99) // 100] AS threshold_mm
FROM wet JOIN wet AS earlier
    ON earlier.location_id = wet.location_id AND wet.date_utc - earlier.date_utc BETWEEN 1 AND 30
GROUP BY wet.location_id, wet.date_utc, wet.total_mm
HAVING wet_days >= 14 AND wet.total_mm > threshold_mm
