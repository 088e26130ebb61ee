-- Abandonment rate per report week and type, with subtotals, half-up to one decimal.
, grid AS (
    SELECT w.week, t.customer_type
    FROM (VALUES (1), (2), (NULL)) w(week), (VALUES ('retail'), ('trade'), (NULL)) t(customer_type)
),
counted AS (
    SELECT g.week, g.customer_type,
        (SELECT count(*) FROM calls c WHERE c.week IN (1, 2)
            AND (g.week IS NULL OR c.week = g.week)
            AND (g.customer_type IS NULL OR c.customer_type = g.customer_type)) AS calls,
        (SELECT count(*) FROM abandoned a WHERE a.week IN (1, 2)
            AND (g.week IS NULL OR a.week = g.week)
            AND (g.customer_type IS NULL OR a.customer_type = g.customer_type)) AS abandoned
    FROM grid g
)
SELECT CAST(week AS INTEGER) AS week, customer_type, CAST(calls AS BIGINT) AS calls,
    CAST(abandoned AS BIGINT) AS abandoned,
    CASE WHEN calls + abandoned = 0 THEN 0.0
         ELSE CAST(((2000 * abandoned + (calls + abandoned)) // (2 * (calls + abandoned))) AS DOUBLE) / 10 END AS rate
FROM counted
