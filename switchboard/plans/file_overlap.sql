--STANDALONE
-- Overlapping pairs of call-log files with shared and one-sided distinct timestamps in the common window.
WITH legs AS (
    SELECT DISTINCT src_file, ts FROM (
        SELECT src_file, CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
        FROM call_legs
    ) WHERE ts IS NOT NULL
),
bounds AS (SELECT src_file, min(ts) AS lo, max(ts) AS hi FROM legs GROUP BY src_file),
pairs AS (
    SELECT a.src_file AS file_a, b.src_file AS file_b, greatest(a.lo, b.lo) AS ws, least(a.hi, b.hi) AS we
    FROM bounds a JOIN bounds b ON a.src_file < b.src_file AND a.lo < b.hi AND b.lo < a.hi
),
sides AS (
    SELECT p.file_a, p.file_b, x.ts, bool_or(x.src_file = p.file_a) AS in_a, bool_or(x.src_file = p.file_b) AS in_b
    FROM pairs p JOIN legs x ON x.src_file IN (p.file_a, p.file_b) AND x.ts BETWEEN p.ws AND p.we
    GROUP BY p.file_a, p.file_b, x.ts
)
SELECT p.file_a, p.file_b, p.ws AS window_start, p.we AS window_end,
    CAST(count(s.ts) FILTER (WHERE s.in_a AND s.in_b) AS BIGINT) AS shared,
    CAST(count(s.ts) FILTER (WHERE s.in_a AND NOT s.in_b) AS BIGINT) AS only_a,
    CAST(count(s.ts) FILTER (WHERE s.in_b AND NOT s.in_a) AS BIGINT) AS only_b
FROM pairs p LEFT JOIN sides s ON s.file_a = p.file_a AND s.file_b = p.file_b
GROUP BY p.file_a, p.file_b, p.ws, p.we
