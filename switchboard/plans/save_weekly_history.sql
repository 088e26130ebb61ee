-- This week's totals upserted into the stored weekly history.
@REPORT_FIGURES@
, incoming AS (
    SELECT start_date AS week_start, end_date AS week_end, calls + abandoned AS total_calls, retail_calls, trade_calls,
        abandoned AS abandoned_total, retail_abandoned, trade_abandoned,
        CAST(TIMESTAMP '2026-02-10 09:00:00' AS TIMESTAMP) AS report_generated_date
    FROM figures WHERE week = 1
)
SELECT week_start, week_end, CAST(total_calls AS BIGINT) AS total_calls, CAST(retail_calls AS BIGINT) AS retail_calls,
    CAST(trade_calls AS BIGINT) AS trade_calls, CAST(abandoned_total AS BIGINT) AS abandoned_total,
    CAST(retail_abandoned AS BIGINT) AS retail_abandoned, CAST(trade_abandoned AS BIGINT) AS trade_abandoned,
    report_generated_date
FROM week_history h
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.week_start = h.week_start AND i.week_end = h.week_end)
UNION ALL
SELECT * FROM incoming
