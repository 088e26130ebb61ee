--STANDALONE
-- Every stored history row: parts add up to the total, and abandon parts to the abandon total.
SELECT 'total' AS "check", strftime(week_start, '%Y-%m-%d') || '|' || strftime(report_generated_date, '%Y-%m-%d %H:%M:%S') AS key,
    CAST(retail_calls + trade_calls + abandoned_total AS BIGINT) AS expected, CAST(total_calls AS BIGINT) AS actual,
    coalesce(retail_calls + trade_calls + abandoned_total = total_calls, false) AS passed
FROM week_history
UNION ALL
SELECT 'abandoned', strftime(week_start, '%Y-%m-%d') || '|' || strftime(report_generated_date, '%Y-%m-%d %H:%M:%S'),
    CAST(retail_abandoned + trade_abandoned AS BIGINT), CAST(abandoned_total AS BIGINT),
    coalesce(retail_abandoned + trade_abandoned = abandoned_total, false)
FROM week_history
