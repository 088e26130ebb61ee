--STANDALONE
-- Logged last weeks against the first entry that reported the same dates as this week.
WITH refs AS (
    SELECT this_week.start_date AS s, this_week.end_date AS e, arg_min(this_week, entry_seq) AS ref
    FROM logged_reports GROUP BY this_week.start_date, this_week.end_date
),
lw AS (SELECT entry_seq, last_week FROM logged_reports WHERE last_week IS NOT NULL),
j AS (SELECT lw.entry_seq, lw.last_week AS a, r.ref FROM lw JOIN refs r ON r.s = lw.last_week.start_date AND r.e = lw.last_week.end_date)
SELECT entry_seq, metric, a.start_date AS start_date, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
    CAST(actual - expected AS BIGINT) AS diff, coalesce(actual = expected, false) AS passed
FROM (
    SELECT entry_seq, a, 'retail' AS metric, ref.retail AS expected, a.retail AS actual FROM j
    UNION ALL SELECT entry_seq, a, 'trade', ref.trade, a.trade FROM j
    UNION ALL SELECT entry_seq, a, 'abandoned', ref.abandoned, a.abandoned FROM j
    UNION ALL SELECT entry_seq, a, 'total', ref.total, a.total FROM j
)
