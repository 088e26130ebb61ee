-- This report's two snapshot rows upserted into the snapshot table.
@REPORT_FIGURES@
, incoming AS (
    SELECT report_date, CAST(week AS INTEGER) AS week_number,
        CASE WHEN week = 1 THEN 'This Week' ELSE 'Last Week' END AS week_label,
        start_date AS week_start_date, end_date AS week_end_date,
        CAST(calls + abandoned AS INTEGER) AS total_calls, CAST(retail_calls AS INTEGER) AS retail_calls,
        CAST(trade_calls AS INTEGER) AS trade_calls, CAST(abandoned AS INTEGER) AS abandoned_calls,
        CAST(answered AS INTEGER) AS answered_calls,
        CAST(CASE WHEN calls + abandoned = 0 THEN 0
             ELSE ((20000 * abandoned + calls + abandoned) // (2 * (calls + abandoned))) / 100.0 END AS DECIMAL(5, 2)) AS abandonment_rate,
        CAST(CASE WHEN retail_calls + retail_abandoned = 0 THEN 0
             ELSE ((20000 * retail_abandoned + retail_calls + retail_abandoned) // (2 * (retail_calls + retail_abandoned))) / 100.0 END AS DECIMAL(5, 2)) AS retail_abandonment_rate,
        CAST(CASE WHEN trade_calls + trade_abandoned = 0 THEN 0
             ELSE ((20000 * trade_abandoned + trade_calls + trade_abandoned) // (2 * (trade_calls + trade_abandoned))) / 100.0 END AS DECIMAL(5, 2)) AS trade_abandonment_rate,
        TIMESTAMP '2026-02-10 09:00:00' AS created_at
    FROM figures
)
SELECT s.report_date, s.week_number, s.week_label, s.week_start_date, s.week_end_date, s.total_calls, s.retail_calls,
    s.trade_calls, s.abandoned_calls, s.answered_calls, s.abandonment_rate, s.retail_abandonment_rate,
    s.trade_abandonment_rate, s.created_at
FROM week_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.report_date = s.report_date AND i.week_number = s.week_number)
UNION ALL
SELECT i.report_date, i.week_number, coalesce(s.week_label, i.week_label), i.week_start_date, i.week_end_date,
    i.total_calls, i.retail_calls, i.trade_calls, i.abandoned_calls, i.answered_calls, i.abandonment_rate,
    i.retail_abandonment_rate, i.trade_abandonment_rate, coalesce(s.created_at, i.created_at)
FROM incoming i LEFT JOIN week_snapshots s ON s.report_date = i.report_date AND s.week_number = i.week_number
