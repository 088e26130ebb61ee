-- Figures of the two report weeks (appended to the cleaned feeds' common tables).
, anchor_d AS (SELECT max(CAST(call_start AS DATE)) AS d FROM calls),
figures AS (
    SELECT w.week,
        CASE w.week WHEN 1 THEN a.d - 6 ELSE a.d - 13 END AS start_date,
        CASE w.week WHEN 1 THEN a.d ELSE a.d - 7 END AS end_date,
        a.d + 1 AS report_date,
        (SELECT count(*) FROM calls c WHERE c.week = w.week) AS calls,
        (SELECT count(*) FROM calls c WHERE c.week = w.week AND c.is_answered) AS answered,
        (SELECT count(*) FROM calls c WHERE c.week = w.week AND c.customer_type = 'retail') AS retail_calls,
        (SELECT count(*) FROM calls c WHERE c.week = w.week AND c.customer_type = 'trade') AS trade_calls,
        (SELECT count(*) FROM abandoned b WHERE b.week = w.week) AS abandoned,
        (SELECT count(*) FROM abandoned b WHERE b.week = w.week AND b.customer_type = 'retail') AS retail_abandoned,
        (SELECT count(*) FROM abandoned b WHERE b.week = w.week AND b.customer_type = 'trade') AS trade_abandoned
    FROM (VALUES (1), (2)) w(week), anchor_d a
)
