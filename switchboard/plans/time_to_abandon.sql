-- Mean wait, number of abandons and the busiest day per report week.
, per_week AS (
    SELECT week, count(*) AS abandons, avg(wait_sec) AS avg_wait FROM abandoned WHERE week IN (1, 2) GROUP BY week
),
per_day AS (
    SELECT week, CAST(call_start AS DATE) AS d, count(*) AS n FROM abandoned WHERE week IN (1, 2) GROUP BY ALL
),
peak AS (
    SELECT week, n, d FROM (
        SELECT *, row_number() OVER (PARTITION BY week ORDER BY n DESC, d) AS rn FROM per_day
    ) WHERE rn = 1
)
SELECT CAST(w.week AS INTEGER) AS week, CAST(coalesce(p.abandons, 0) AS BIGINT) AS abandons,
    CAST(p.avg_wait AS DOUBLE) AS avg_wait_sec, CAST(coalesce(k.n, 0) AS BIGINT) AS peak_day_count, k.d AS peak_day
FROM (VALUES (1), (2)) w(week)
LEFT JOIN per_week p ON p.week = w.week
LEFT JOIN peak k ON k.week = w.week
