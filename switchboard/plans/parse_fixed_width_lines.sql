--STANDALONE
-- Each data line of every mailed feed body with its parse outcome.
SELECT message_id, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
    customer_number, vehicle_number
FROM (@FIXED_WIDTH_LINES@)
