-- Calls in Monday-to-Sunday calendar weeks.
, anchor_w AS (
    SELECT CASE WHEN isodow(max(call_start)) = 1 THEN CAST(date_trunc('week', max(call_start)) AS DATE) - 7
                ELSE CAST(date_trunc('week', max(call_start)) AS DATE) END AS w
    FROM calls
),
numbered AS (
    SELECT call_id, call_start,
        CAST(CASE WHEN CAST(call_start AS DATE) >= w AND CAST(call_start AS DATE) < w + 7 THEN 1
                  WHEN CAST(call_start AS DATE) >= w - 7 AND CAST(call_start AS DATE) < w THEN 2
                  ELSE 3 END AS INTEGER) AS week
    FROM calls, anchor_w
)
SELECT call_id, call_start, week,
    CASE WHEN week < 3 THEN CAST(date_trunc('week', call_start) AS DATE) END AS week_start
FROM numbered
