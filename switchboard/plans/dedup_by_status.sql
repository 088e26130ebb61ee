--STANDALONE
-- One inbound leg per (call id, time): Answered over Unanswered over other statuses.
WITH legs AS (
    SELECT *, CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
             THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM call_legs
)
SELECT call_id, ts AS call_time, src_file, row_ord, status FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id, ts ORDER BY
        CASE WHEN status = 'Answered' THEN 0 WHEN status = 'Unanswered' THEN 1 ELSE 2 END, src_file, row_ord) AS rn
    FROM legs WHERE ts IS NOT NULL AND direction IN ('Inbound', 'Inbound Queue') AND call_id IS NOT NULL
) WHERE rn = 1
