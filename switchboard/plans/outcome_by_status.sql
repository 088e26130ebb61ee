-- Duration-based outcome flags beside the status-based abandon rule.
SELECT call_id, is_answered, is_abandoned,
    talking_total_sec = 0 AND NOT list_contains(string_split(statuses, ','), 'Answered') AS abandoned_by_status
FROM calls
