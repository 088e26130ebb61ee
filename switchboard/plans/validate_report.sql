-- Report-week arithmetic (blocking) and last week's drift against the first log entry of its dates.
@REPORT_FIGURES@
, f AS (SELECT week, start_date, end_date, retail_calls, trade_calls, abandoned, calls + abandoned AS total FROM figures),
both_weeks AS (
    SELECT (SELECT count(*) FROM calls WHERE week IN (1, 2)) + (SELECT count(*) FROM abandoned WHERE week IN (1, 2)) AS total
),
ref AS (
    SELECT arg_min(this_week, entry_seq) AS r FROM logged_reports l, f
    WHERE f.week = 2 AND l.this_week.start_date = f.start_date AND l.this_week.end_date = f.end_date
),
w2 AS (SELECT f.*, ref.r FROM f, ref WHERE f.week = 2)
SELECT 'parts_sum' AS "check", CAST(week AS VARCHAR) AS key, CAST(retail_calls + trade_calls + abandoned AS VARCHAR) AS expected,
    CAST(total AS VARCHAR) AS actual, retail_calls + trade_calls + abandoned = total AS passed, true AS blocking
FROM f
UNION ALL
SELECT 'weeks_sum', 'all', CAST((SELECT sum(total) FROM f) AS VARCHAR), CAST(b.total AS VARCHAR),
    (SELECT sum(total) FROM f) = b.total, true FROM both_weeks b
UNION ALL
SELECT 'no_stray_week', 'all', '1,2',
    (SELECT string_agg(CAST(week AS VARCHAR), ',' ORDER BY week) FROM f WHERE total > 0), true, true
UNION ALL SELECT 'drift_retail', '2', CAST(r.retail AS VARCHAR), CAST(retail_calls AS VARCHAR), coalesce(r.retail = retail_calls, r IS NULL), false FROM w2
UNION ALL SELECT 'drift_trade', '2', CAST(r.trade AS VARCHAR), CAST(trade_calls AS VARCHAR), coalesce(r.trade = trade_calls, r IS NULL), false FROM w2
UNION ALL SELECT 'drift_abandoned', '2', CAST(r.abandoned AS VARCHAR), CAST(abandoned AS VARCHAR), coalesce(r.abandoned = abandoned, r IS NULL), false FROM w2
UNION ALL SELECT 'drift_total', '2', CAST(r.total AS VARCHAR), CAST(total AS VARCHAR), coalesce(r.total = total, r IS NULL), false FROM w2
