--STANDALONE
-- Stored periods are seven days long and end before the next period starts.
WITH periods AS (SELECT DISTINCT week_start, week_end FROM week_history),
nxt AS (SELECT *, lead(week_start) OVER (ORDER BY week_start, week_end) AS next_start FROM periods)
SELECT 'length' AS "check", strftime(week_start, '%Y-%m-%d') AS key, '6' AS expected,
    CAST(date_diff('day', week_start, week_end) AS VARCHAR) AS actual, date_diff('day', week_start, week_end) = 6 AS passed
FROM nxt
UNION ALL
SELECT 'order', strftime(week_start, '%Y-%m-%d'), strftime(next_start, '%Y-%m-%d'), strftime(week_end, '%Y-%m-%d'),
    coalesce(week_end < next_start, true)
FROM nxt
