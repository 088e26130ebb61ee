-- Calls numbered into whole-day report weeks.
SELECT call_id, call_start, week FROM calls
