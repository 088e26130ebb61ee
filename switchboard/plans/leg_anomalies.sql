--STANDALONE
-- Status and direction values, answered legs without talk, and calls with several statuses or activities.
WITH legs AS (
    SELECT *,
        CASE WHEN regexp_matches(talking, '^\s*\d+:\d+:\d+\s*$')
             THEN CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
                + CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
                + CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 3) AS BIGINT) ELSE 0 END AS talk_sec
    FROM call_legs
    WHERE regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
      AND try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
per_call AS (
    SELECT call_id, count(DISTINCT status) AS n_status, count(DISTINCT activity) AS n_activity
    FROM legs WHERE call_id IS NOT NULL GROUP BY call_id
)
SELECT 'status' AS "check", status AS value, CAST(count(*) AS BIGINT) AS count FROM legs GROUP BY status
UNION ALL
SELECT 'direction', direction, count(*) FROM legs GROUP BY direction
UNION ALL
SELECT 'answered_zero_talk', 'all', count(*) FROM legs WHERE status = 'Answered' AND talk_sec = 0
UNION ALL
SELECT 'multi_status', 'all', count(*) FROM per_call WHERE n_status > 1
UNION ALL
SELECT 'multi_activity', 'all', count(*) FROM per_call WHERE n_activity > 1
