-- Calls and abandons split at the midpoint of the calls' time span.
, mid AS (
    SELECT min(call_start) + to_microseconds(date_diff('microsecond', min(call_start), max(call_start)) // 2) AS mid
    FROM calls
),
both_feeds AS (
    SELECT 'calls' AS source, call_id AS id, call_start AS ts FROM calls
    UNION ALL
    SELECT 'abandoned', src_file || ':' || CAST(row_ord AS VARCHAR), call_start FROM abandoned
)
SELECT source, id, ts, CAST(CASE WHEN ts IS NULL THEN NULL WHEN ts >= mid THEN 1 ELSE 2 END AS INTEGER) AS half
FROM both_feeds, mid
