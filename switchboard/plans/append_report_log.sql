-- The stored report log plus this report's entry.
@REPORT_FIGURES@
, wk AS (
    SELECT week, report_date, {'start_date': start_date, 'end_date': end_date, 'retail': CAST(retail_calls AS BIGINT),
        'trade': CAST(trade_calls AS BIGINT), 'abandoned': CAST(abandoned AS BIGINT),
        'total': CAST(calls + abandoned AS BIGINT)} AS s
    FROM figures
)
SELECT entry_seq, report_date, this_week, last_week FROM logged_reports
UNION ALL
SELECT (SELECT coalesce(max(entry_seq) + 1, 0) FROM logged_reports), w1.report_date, w1.s, w2.s
FROM wk w1, wk w2 WHERE w1.week = 1 AND w2.week = 2
