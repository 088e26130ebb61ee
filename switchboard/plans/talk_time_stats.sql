-- Talk-time statistics of answered calls per report week and type, with the retail-trade gap in means.
, grid AS (
    SELECT w.week, t.customer_type FROM (VALUES (1), (2)) w(week), (VALUES ('retail'), ('trade')) t(customer_type)
),
stats AS (
    SELECT week, customer_type, count(*) AS calls, sum(talking_total_sec) AS total_sec,
        avg(talking_total_sec) AS mean_sec, median(talking_total_sec) AS median_sec,
        min(talking_total_sec) AS min_sec, max(talking_total_sec) AS max_sec
    FROM calls WHERE week IN (1, 2) AND is_answered GROUP BY week, customer_type
),
cells AS (
    SELECT g.week, g.customer_type, s.calls, s.total_sec, s.mean_sec, s.median_sec, s.min_sec, s.max_sec
    FROM grid g LEFT JOIN stats s ON s.week = g.week AND s.customer_type = g.customer_type
),
gaps AS (
    SELECT week, abs(max(mean_sec) FILTER (WHERE customer_type = 'retail')
                   - max(mean_sec) FILTER (WHERE customer_type = 'trade')) AS gap
    FROM cells GROUP BY week
)
SELECT CAST(c.week AS INTEGER) AS week, c.customer_type, CAST(coalesce(c.calls, 0) AS BIGINT) AS calls,
    CAST(c.total_sec AS BIGINT) AS total_sec, CAST(c.mean_sec AS DOUBLE) AS mean_sec,
    CAST(c.median_sec AS DOUBLE) AS median_sec, CAST(c.min_sec AS BIGINT) AS min_sec,
    CAST(c.max_sec AS BIGINT) AS max_sec, CAST(g.gap AS DOUBLE) AS gap_sec
FROM cells c JOIN gaps g ON g.week = c.week
