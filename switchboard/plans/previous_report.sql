--STANDALONE
-- The This Week snapshot of the report before the newest one.
SELECT report_date, week_start_date, week_end_date, total_calls, retail_calls, trade_calls, abandoned_calls, abandonment_rate
FROM week_snapshots WHERE week_label = 'This Week'
ORDER BY report_date DESC, created_at DESC
LIMIT 1 OFFSET 1
