-- Report-week contacts of both feeds before opening and after closing.
, contacts AS (
    SELECT week, call_start AS ts FROM calls WHERE week IN (1, 2) AND call_start IS NOT NULL
    UNION ALL
    SELECT week, call_start FROM abandoned WHERE week IN (1, 2) AND call_start IS NOT NULL
),
tagged AS (
    SELECT week,
        CASE WHEN hour(ts) < (CASE WHEN isodow(ts) <= 6 THEN 8 ELSE 10 END) THEN 'before'
             WHEN hour(ts) >= (CASE WHEN isodow(ts) <= 5 THEN 20 WHEN isodow(ts) = 6 THEN 18 ELSE 16 END) THEN 'after'
             ELSE 'during' END AS period
    FROM contacts
),
counted AS (
    SELECT w.week,
        count(*) FILTER (WHERE t.period = 'before') AS before_n,
        count(*) FILTER (WHERE t.period = 'after') AS after_n
    FROM (VALUES (1), (2)) w(week) LEFT JOIN tagged t ON t.week = w.week
    GROUP BY w.week
)
SELECT CAST(week AS INTEGER) AS week, CAST(before_n AS BIGINT) AS "before", CAST(after_n AS BIGINT) AS "after",
    CAST(before_n + after_n AS BIGINT) AS out_of_hours, before_n + after_n > 100 AS significant
FROM counted
