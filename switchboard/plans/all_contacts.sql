-- Calls and abandons stacked with a source column.
SELECT 'call' AS source, call_id AS id, call_start AS ts, from_number AS number, customer_type, week,
    CAST(NULL AS BIGINT) AS wait_sec
FROM calls
UNION ALL
SELECT 'abandoned', src_file || ':' || CAST(row_ord AS VARCHAR), call_start, caller_id, customer_type, week, wait_sec
FROM abandoned
