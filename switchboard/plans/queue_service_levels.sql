-- Answers within 20 seconds and abandons per week and queue.
, contacts AS (
    SELECT date_trunc('week', call_start) AS w, list_distinct(regexp_extract_all(call_activity_details, '(?i)queue\s*\(([0-9]+)\)', 1)) AS q,
        1 AS call, is_answered::INT AS answered, (is_answered AND ringing_total_sec <= 20)::INT AS in_time FROM calls
    UNION ALL
    SELECT date_trunc('week', call_start), list_distinct(regexp_extract_all(queue, '(?i)queue\s*\(([0-9]+)\)', 1)), 0, 0, 0
    FROM abandoned WHERE call_start IS NOT NULL
)
SELECT CAST(w AS DATE) AS week_start, queue, sum(call)::BIGINT AS calls, sum(answered)::BIGINT AS answered,
    sum(in_time)::BIGINT AS answered_in_time, sum(1 - call)::BIGINT AS abandons,
    100.0 * sum(in_time) / count(*) AS service_level_pct, 100.0 * sum(1 - call) / count(*) AS abandoned_pct
FROM (SELECT * EXCLUDE q, unnest(CASE WHEN len(q) > 0 THEN q ELSE [NULL] END) AS queue FROM contacts) GROUP BY w, queue
