-- Every call's Monday week counted back from the latest Monday.
, lm AS (SELECT CAST(date_trunc('week', max(call_start)) AS DATE) AS lm FROM calls)
SELECT call_id, week_start,
    CAST(floor(date_diff('day', CAST(date_trunc('week', call_start) AS DATE), lm) / 7) + 1 AS INTEGER) AS week_index
FROM calls, lm
