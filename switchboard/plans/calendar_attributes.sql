-- Calendar attributes of every call.
SELECT call_id, date, day_name, CAST(hour(call_start) AS INTEGER) AS hour,
    CAST(isodow(call_start) - 1 AS INTEGER) AS weekday, week_start
FROM calls
