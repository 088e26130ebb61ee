--STANDALONE
-- Time coverage of the call-log files per file, date, weekday, Monday week, file and date, and overall.
WITH legs AS (
    SELECT src_file, call_id, ts, CAST(ts AS DATE) AS d FROM (
        SELECT *, CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
        FROM call_legs
    ) WHERE ts IS NOT NULL
)
SELECT 'file' AS grain, src_file AS key, min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(count(*) AS BIGINT) AS legs, CAST(count(DISTINCT call_id) AS BIGINT) AS calls, CAST(NULL AS INTEGER) AS span_days
FROM legs GROUP BY src_file
UNION ALL
SELECT 'date', strftime(d, '%Y-%m-%d'), NULL, NULL, count(*), count(DISTINCT call_id), NULL FROM legs GROUP BY d
UNION ALL
SELECT 'weekday', dayname(d), NULL, NULL, count(*), count(DISTINCT call_id), NULL FROM legs GROUP BY dayname(d)
UNION ALL
SELECT 'week', strftime(CAST(date_trunc('week', d) AS DATE), '%Y-%m-%d'), NULL, NULL, count(*), count(DISTINCT call_id), NULL
FROM legs GROUP BY date_trunc('week', d)
UNION ALL
SELECT 'file_date', src_file || '|' || strftime(d, '%Y-%m-%d'), NULL, NULL, count(*), count(DISTINCT call_id), NULL
FROM legs GROUP BY src_file, d
UNION ALL
SELECT 'all', 'all', min(ts), max(ts), count(*), count(DISTINCT call_id),
    CAST(date_diff('day', min(d), max(d)) AS INTEGER) FROM legs
