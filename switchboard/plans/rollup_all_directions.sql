--STANDALONE
-- Legs of every direction and file rolled up per call id, with ring, talk and cost sums.
WITH legs AS (
    SELECT *, CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
             THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_matches(ringing, '^\s*\d+:\d+:\d+\s*$')
             THEN CAST(regexp_extract(ringing, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
                + CAST(regexp_extract(ringing, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
                + CAST(regexp_extract(ringing, '(\d+):(\d+):(\d+)', 3) AS BIGINT) ELSE 0 END AS ring_sec,
        CASE WHEN regexp_matches(talking, '^\s*\d+:\d+:\d+\s*$')
             THEN CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
                + CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
                + CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 3) AS BIGINT) ELSE 0 END AS talk_sec
    FROM call_legs
)
SELECT call_id, min(ts) AS call_start,
    arg_min(from_number, CASE WHEN from_number IS NOT NULL THEN (src_file, row_ord) END) AS from_number,
    arg_min(to_number, CASE WHEN to_number IS NOT NULL THEN (src_file, row_ord) END) AS to_number,
    arg_min(direction, CASE WHEN direction IS NOT NULL THEN (src_file, row_ord) END) AS direction,
    CAST(sum(ring_sec) AS BIGINT) AS ringing_total_sec, CAST(sum(talk_sec) AS BIGINT) AS talking_total_sec,
    CAST(sum(TRY_CAST(cost AS DECIMAL(20, 8))) AS DECIMAL(12, 2)) AS cost,
    coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses,
    coalesce(string_agg(DISTINCT activity, ' | ' ORDER BY activity), '') AS activities
FROM legs WHERE ts IS NOT NULL AND call_id IS NOT NULL
GROUP BY call_id
