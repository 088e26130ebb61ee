-- Abandons with wait spread, calls, answered, other and total per report week and weekday.
, grid AS (
    SELECT w.week, d.day_name
    FROM (VALUES (1), (2)) w(week),
         (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) d(day_name)
),
ab AS (
    SELECT week, dayname(call_start) AS day_name, count(*) AS abandoned,
        min(wait_sec) AS mn, avg(wait_sec) AS av, max(wait_sec) AS mx
    FROM abandoned WHERE week IN (1, 2) GROUP BY ALL
),
cl AS (
    SELECT week, dayname(call_start) AS day_name, count(*) AS calls, count(*) FILTER (WHERE is_answered) AS answered
    FROM calls WHERE week IN (1, 2) GROUP BY ALL
)
SELECT CAST(g.week AS INTEGER) AS week, g.day_name,
    CAST(coalesce(ab.abandoned, 0) AS BIGINT) AS abandoned,
    CAST(ab.mn AS BIGINT) AS min_wait_sec, CAST(ab.av AS DOUBLE) AS avg_wait_sec, CAST(ab.mx AS BIGINT) AS max_wait_sec,
    CAST(coalesce(cl.calls, 0) AS BIGINT) AS calls, CAST(coalesce(cl.answered, 0) AS BIGINT) AS answered,
    CAST(coalesce(cl.calls, 0) - coalesce(cl.answered, 0) AS BIGINT) AS other,
    CAST(coalesce(cl.calls, 0) + coalesce(ab.abandoned, 0) AS BIGINT) AS total
FROM grid g
LEFT JOIN ab ON ab.week = g.week AND ab.day_name = g.day_name
LEFT JOIN cl ON cl.week = g.week AND cl.day_name = g.day_name
