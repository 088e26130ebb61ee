-- Abandon waits in minutes (min, most common, max) beside status-deduplicated leg totals per week and weekday.
, dleg AS (
    SELECT call_id, ts, status FROM (
        SELECT *, row_number() OVER (PARTITION BY call_id, ts ORDER BY
            CASE WHEN status = 'Answered' THEN 0 WHEN status = 'Unanswered' THEN 1 ELSE 2 END, src_file, row_ord) AS rn
        FROM (SELECT *, CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM call_legs)
        WHERE ts IS NOT NULL AND direction IN ('Inbound', 'Inbound Queue') AND call_id IS NOT NULL
    ) WHERE rn = 1
),
dleg_w AS (
    SELECT CASE WHEN date_diff('day', CAST(l.ts AS DATE), a.d) BETWEEN 0 AND 6 THEN 1
                WHEN date_diff('day', CAST(l.ts AS DATE), a.d) BETWEEN 7 AND 13 THEN 2 ELSE 3 END AS week,
        dayname(l.ts) AS day_name, l.status
    FROM dleg l CROSS JOIN (SELECT max(CAST(call_start AS DATE)) AS d FROM calls) a
),
leg_counts AS (
    SELECT week, day_name, count(*) AS total_legs, count(*) FILTER (WHERE status = 'Answered') AS answered_legs
    FROM dleg_w WHERE week IN (1, 2) GROUP BY ALL
),
ab AS (SELECT week, dayname(call_start) AS day_name, wait_sec FROM abandoned WHERE week IN (1, 2)),
ab_counts AS (
    SELECT week, day_name, count(*) AS abandoned, min(wait_sec) AS mn, max(wait_sec) AS mx FROM ab GROUP BY ALL
),
modes AS (
    SELECT week, day_name, wait_sec AS mode_sec FROM (
        SELECT week, day_name, wait_sec, row_number() OVER (PARTITION BY week, day_name ORDER BY count(*) DESC, wait_sec) AS rn
        FROM ab WHERE wait_sec IS NOT NULL GROUP BY week, day_name, wait_sec
    ) WHERE rn = 1
),
cells AS (SELECT week, day_name FROM leg_counts UNION SELECT week, day_name FROM ab_counts)
SELECT CAST(c.week AS INTEGER) AS week, c.day_name, CAST(coalesce(a.abandoned, 0) AS BIGINT) AS abandoned,
    a.mn / 60.0 AS min_wait_min, m.mode_sec / 60.0 AS mode_wait_min, a.mx / 60.0 AS max_wait_min,
    CAST(coalesce(l.total_legs, 0) AS BIGINT) AS total_legs, CAST(coalesce(l.answered_legs, 0) AS BIGINT) AS answered_legs
FROM cells c
LEFT JOIN ab_counts a ON a.week = c.week AND a.day_name = c.day_name
LEFT JOIN modes m ON m.week = c.week AND m.day_name = c.day_name
LEFT JOIN leg_counts l ON l.week = c.week AND l.day_name = c.day_name
