-- The report requests with their dates parsed, and whether all that were given are real.
WITH parsed AS (
    SELECT
        *,
        timezone('UTC', requested_at)::DATE AS today,
        [report_date, date_from, date_to] AS texts,
        [if(t SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(t AS DATE), NULL) FOR t IN texts]
            AS dates
    FROM report_requests
)
SELECT
    *,
    dates[1] AS chosen_day,
    dates[2] AS first_day,
    dates[3] AS last_day,
    texts[1] IS NULL OR dates[1] IS NOT NULL AS day_is_real,
    list_count(texts[2:]) = list_count(dates[2:]) AS range_is_real
FROM parsed
