--STANDALONE
-- Percent change of the stored weekly counts from each week to the next, half-up to one decimal.
WITH latest AS (
    SELECT week_start, week_end, max(report_generated_date) AS rgd,
        arg_max(total_calls, report_generated_date) AS total,
        arg_max(retail_calls, report_generated_date) AS retail, arg_max(trade_calls, report_generated_date) AS trade,
        arg_max(abandoned_total, report_generated_date) AS abandoned
    FROM week_history GROUP BY week_start, week_end
),
long AS (
    SELECT week_start, 'total' AS metric, total AS now, rgd, week_end FROM latest
    UNION ALL SELECT week_start, 'retail', retail, rgd, week_end FROM latest
    UNION ALL SELECT week_start, 'trade', trade, rgd, week_end FROM latest
    UNION ALL SELECT week_start, 'abandoned', abandoned, rgd, week_end FROM latest
),
per_start AS (
    SELECT metric, week_start, arg_max(now, (rgd, week_end)) AS v FROM long GROUP BY metric, week_start
),
prev AS (
    SELECT metric, week_start, lag(v) OVER (PARTITION BY metric ORDER BY week_start) AS previous FROM per_start
),
paired AS (
    SELECT l.week_start, l.metric, l.now, p.previous FROM long l JOIN prev p USING (metric, week_start)
)
SELECT week_start, metric, CAST(now AS BIGINT) AS now, CAST(previous AS BIGINT) AS previous,
    CASE WHEN previous IS NULL THEN NULL
         WHEN previous = 0 THEN CASE WHEN now > 0 THEN 100.0 ELSE 0.0 END
         ELSE sign((now - previous) * previous)
              * ((2000 * abs(now - previous) + abs(previous)) // (2 * abs(previous))) / 10.0 END AS pct
FROM paired
