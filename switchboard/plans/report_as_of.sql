-- Report weeks' calls, abandons and rates replayed for a past report date.
, grid AS (
    SELECT w.week, t.customer_type
    FROM (VALUES (1), (2)) w(week), (VALUES ('retail'), ('trade')) t(customer_type)
),
counted AS (
    SELECT g.week, g.customer_type,
        (SELECT count(*) FROM calls c WHERE c.week = g.week AND c.customer_type = g.customer_type) AS calls,
        (SELECT count(*) FROM abandoned a WHERE a.week = g.week AND a.customer_type = g.customer_type) AS abandoned
    FROM grid g
)
SELECT CAST(week AS INTEGER) AS week, customer_type, CAST(calls AS BIGINT) AS calls,
    CAST(abandoned AS BIGINT) AS abandoned,
    CASE WHEN calls + abandoned = 0 THEN 0.0
         ELSE CAST(((2000 * abandoned + (calls + abandoned)) // (2 * (calls + abandoned))) AS DOUBLE) / 10 END AS rate
FROM counted
