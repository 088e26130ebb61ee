-- Last week's counts replaced by the latest stored history row of exactly that week; rates re-derived.
, anchor_d AS (SELECT max(CAST(call_start AS DATE)) AS d FROM calls),
periods AS (
    SELECT 1 AS week, d - 6 AS start_date, d AS end_date FROM anchor_d
    UNION ALL SELECT 2, d - 13, d - 7 FROM anchor_d
),
fig AS (
    SELECT p.week, p.start_date, p.end_date,
        (SELECT count(*) FROM calls c WHERE c.week = p.week AND c.customer_type = 'retail') AS retail_calls,
        (SELECT count(*) FROM calls c WHERE c.week = p.week AND c.customer_type = 'trade') AS trade_calls,
        (SELECT count(*) FROM abandoned a WHERE a.week = p.week AND a.customer_type = 'retail') AS retail_abandoned,
        (SELECT count(*) FROM abandoned a WHERE a.week = p.week AND a.customer_type = 'trade') AS trade_abandoned
    FROM periods p
),
stored AS (
    SELECT week_start, week_end,
        arg_max(retail_calls, report_generated_date) AS h_retail, arg_max(trade_calls, report_generated_date) AS h_trade,
        arg_max(retail_abandoned, report_generated_date) AS h_ra, arg_max(trade_abandoned, report_generated_date) AS h_ta
    FROM week_history GROUP BY week_start, week_end
),
frozen AS (
    SELECT f.week, f.start_date AS week_start, f.end_date AS week_end,
        f.week = 2 AND s.week_start IS NOT NULL AS frozen,
        CASE WHEN f.week = 2 AND s.week_start IS NOT NULL THEN s.h_retail ELSE f.retail_calls END AS rc,
        CASE WHEN f.week = 2 AND s.week_start IS NOT NULL THEN s.h_trade ELSE f.trade_calls END AS tc,
        CASE WHEN f.week = 2 AND s.week_start IS NOT NULL THEN s.h_ra ELSE f.retail_abandoned END AS ra,
        CASE WHEN f.week = 2 AND s.week_start IS NOT NULL THEN s.h_ta ELSE f.trade_abandoned END AS ta
    FROM fig f LEFT JOIN stored s ON s.week_start = f.start_date AND s.week_end = f.end_date
),
counts AS (SELECT *, ra + ta AS ab, rc + tc + ra + ta AS tot FROM frozen)
SELECT CAST(week AS INTEGER) AS week, week_start, week_end, CAST(rc AS BIGINT) AS retail_calls,
    CAST(tc AS BIGINT) AS trade_calls, CAST(ra AS BIGINT) AS retail_abandoned, CAST(ta AS BIGINT) AS trade_abandoned,
    CAST(ab AS BIGINT) AS abandoned, CAST(tot AS BIGINT) AS total,
    CASE WHEN tot = 0 THEN 0.0 ELSE ((2000 * ab + tot) // (2 * tot)) / 10.0 END AS rate,
    CASE WHEN rc + ra = 0 THEN 0.0 ELSE ((2000 * ra + rc + ra) // (2 * (rc + ra))) / 10.0 END AS retail_rate,
    CASE WHEN tc + ta = 0 THEN 0.0 ELSE ((2000 * ta + tc + ta) // (2 * (tc + ta))) / 10.0 END AS trade_rate,
    frozen
FROM counts
