-- Calls and abandons in rolling seven-day weeks ending at the latest call time.
, m AS (SELECT max(call_start) AS m FROM calls),
both_feeds AS (
    SELECT 'calls' AS source, call_id AS id, call_start AS ts FROM calls
    UNION ALL
    SELECT 'abandoned', src_file || ':' || CAST(row_ord AS VARCHAR), call_start FROM abandoned
)
SELECT source, id, ts,
    CAST(CASE WHEN ts > m - INTERVAL 7 DAY AND ts <= m THEN 1
              WHEN ts > m - INTERVAL 14 DAY AND ts <= m - INTERVAL 7 DAY THEN 2
              ELSE 3 END AS INTEGER) AS week
FROM both_feeds, m
