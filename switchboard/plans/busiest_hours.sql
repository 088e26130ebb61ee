-- Report-week contacts per week, weekday and hour.
, c AS (
    SELECT week, dayname(call_start) AS day_name, isodow(call_start) - 1 AS weekday, hour(call_start) AS hour,
        count(*) AS calls, count(*) FILTER (WHERE is_answered) AS answered
    FROM calls WHERE week IN (1, 2) AND call_start IS NOT NULL GROUP BY ALL
),
a AS (
    SELECT week, dayname(call_start) AS day_name, isodow(call_start) - 1 AS weekday, hour(call_start) AS hour,
        count(*) AS abandoned
    FROM abandoned WHERE week IN (1, 2) AND call_start IS NOT NULL GROUP BY ALL
)
SELECT CAST(coalesce(c.week, a.week) AS INTEGER) AS week, coalesce(c.day_name, a.day_name) AS day_name,
    CAST(coalesce(c.weekday, a.weekday) AS INTEGER) AS weekday, CAST(coalesce(c.hour, a.hour) AS INTEGER) AS hour,
    CAST(coalesce(c.calls, 0) AS BIGINT) AS calls, CAST(coalesce(c.answered, 0) AS BIGINT) AS answered,
    CAST(coalesce(a.abandoned, 0) AS BIGINT) AS abandoned,
    CAST(coalesce(c.calls, 0) + coalesce(a.abandoned, 0) AS BIGINT) AS total
FROM c FULL JOIN a ON a.week = c.week AND a.weekday = c.weekday AND a.hour = c.hour
