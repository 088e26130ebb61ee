-- Report-week calls through a queue, an out-of-office message or the voice agent (case-insensitive).
SELECT CAST(w.week AS INTEGER) AS week, CAST(count(c.call_id) AS BIGINT) AS calls,
    CAST(count(*) FILTER (WHERE contains(lower(c.call_activity_details), 'queue')) AS BIGINT) AS queue,
    CAST(count(*) FILTER (WHERE contains(lower(c.call_activity_details), 'out of office')) AS BIGINT) AS out_of_office,
    CAST(count(*) FILTER (WHERE contains(lower(c.call_activity_details), 'voice agent')) AS BIGINT) AS voice_agent
FROM (VALUES (1), (2)) w(week) LEFT JOIN calls c ON c.week = w.week
GROUP BY w.week
