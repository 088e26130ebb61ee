-- Mean ring and talk seconds per report week and type, unanswered calls included.
, grid AS (
    SELECT w.week, t.customer_type FROM (VALUES (1), (2)) w(week), (VALUES ('retail'), ('trade')) t(customer_type)
),
agg AS (
    SELECT week, customer_type, count(*) AS calls, sum(ringing_total_sec) AS ring, sum(talking_total_sec) AS talk
    FROM calls WHERE week IN (1, 2) GROUP BY week, customer_type
)
SELECT CAST(g.week AS INTEGER) AS week, g.customer_type, CAST(coalesce(a.calls, 0) AS BIGINT) AS calls,
    CAST(a.ring AS DOUBLE) / a.calls AS avg_ring_sec, CAST(a.talk AS DOUBLE) / a.calls AS avg_talk_sec
FROM grid g LEFT JOIN agg a ON a.week = g.week AND a.customer_type = g.customer_type
