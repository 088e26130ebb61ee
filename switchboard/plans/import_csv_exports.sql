--STANDALONE
-- Every exported line of both feeds, empty text being NULL.
SELECT 'calls' AS feed, src_file, nullif(call_time, '') AS call_time, nullif(call_id, '') AS call_id,
       nullif(from_number, '') AS from_number, nullif(to_number, '') AS to_number, nullif(direction, '') AS direction,
       nullif(status, '') AS status, nullif(ringing, '') AS ringing, nullif(talking, '') AS talking,
       nullif(activity, '') AS activity, nullif(cost, '') AS cost, NULL AS caller_id, NULL AS queue,
       NULL AS waiting_time, NULL AS agent_state, NULL AS polling_attempts, NULL AS position
FROM call_legs
UNION ALL
SELECT 'abandoned', src_file, nullif(call_time, ''), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       nullif(caller_id, ''), nullif(queue, ''), nullif(waiting_time, ''), nullif(agent_state, ''),
       nullif(polling_attempts, ''), nullif(position, '')
FROM abandoned_calls
