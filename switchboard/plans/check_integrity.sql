-- Row counts, duplicate keys, time range and week numbering of the cleaned feeds.
SELECT 'raw_legs' AS "check", CAST((SELECT count(*) FROM call_legs) AS VARCHAR) AS value
UNION ALL SELECT 'raw_abandoned', CAST((SELECT count(*) FROM abandoned_calls) AS VARCHAR)
UNION ALL SELECT 'calls', CAST((SELECT count(*) FROM calls) AS VARCHAR)
UNION ALL SELECT 'abandoned', CAST((SELECT count(*) FROM abandoned) AS VARCHAR)
UNION ALL SELECT 'duplicate_call_ids', CAST((SELECT count(*) FROM (SELECT call_id FROM calls GROUP BY call_id HAVING count(*) > 1)) AS VARCHAR)
UNION ALL SELECT 'duplicate_abandon_keys', CAST((SELECT count(*) FROM (SELECT caller_id, call_start FROM abandoned GROUP BY ALL HAVING count(*) > 1)) AS VARCHAR)
UNION ALL SELECT 'first_call', (SELECT strftime(min(call_start), '%Y-%m-%d %H:%M:%S') FROM calls)
UNION ALL SELECT 'last_call', (SELECT strftime(max(call_start), '%Y-%m-%d %H:%M:%S') FROM calls)
UNION ALL SELECT 'weeks_from_one', (SELECT CASE WHEN coalesce(min(week) = 1, false) THEN 'true' ELSE 'false' END FROM calls)
