--STANDALONE
-- Distinct export lines over all files, footers left out, with copies and the first file.
SELECT call_time, call_id, from_number, to_number, direction, status, ringing, talking, activity, cost,
    CAST(count(*) AS BIGINT) AS copies, min(src_file) AS first_file
FROM call_legs WHERE call_time IS DISTINCT FROM 'Totals'
GROUP BY call_time, call_id, from_number, to_number, direction, status, ringing, talking, activity, cost
