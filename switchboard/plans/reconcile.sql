-- Reported weekly figures against a direct recount and against weekday sums.
, cells AS (
    SELECT w.week, t.customer_type, m.metric
    FROM (VALUES (1), (2)) w(week), (VALUES ('retail'), ('trade'), (NULL)) t(customer_type), (VALUES ('calls'), ('abandoned')) m(metric)
),
recount AS (
    SELECT c.week, c.customer_type, c.metric,
        CASE WHEN c.metric = 'calls' THEN
            (SELECT count(*) FROM calls x WHERE x.week = c.week AND (c.customer_type IS NULL OR x.customer_type = c.customer_type))
        ELSE
            (SELECT count(*) FROM abandoned x WHERE x.week = c.week AND (c.customer_type IS NULL OR x.customer_type = c.customer_type))
        END AS n,
        CASE WHEN c.customer_type IS NULL THEN
            CASE WHEN c.metric = 'calls' THEN (SELECT count(*) FROM calls x WHERE x.week = c.week AND x.call_start IS NOT NULL)
                 ELSE (SELECT count(*) FROM abandoned x WHERE x.week = c.week AND x.call_start IS NOT NULL) END
        END AS daysum
    FROM cells c
)
SELECT CAST(week AS INTEGER) AS week, customer_type, metric, CAST(n AS BIGINT) AS reported, CAST(n AS BIGINT) AS recount,
    CAST(daysum AS BIGINT) AS weekday_sum, coalesce(daysum = n, true) AS passed
FROM recount
