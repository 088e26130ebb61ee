-- Report-week calls by who ended them.
, kinds AS (
    SELECT week,
        CASE WHEN contains(call_activity_details, 'Ended by Voice Agent') THEN 'System'
             WHEN NOT regexp_matches(call_activity_details, 'Ended by [^:|]+') THEN 'Unknown'
             WHEN regexp_matches(trim(regexp_extract(call_activity_details, 'Ended by ([^:|]+)', 1),
                                      ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]')
              AND length(trim(regexp_extract(call_activity_details, 'Ended by ([^:|]+)', 1),
                              ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) > 5 THEN 'Customer'
             ELSE 'Agent' END AS ended_by
    FROM calls WHERE week IN (1, 2)
),
grid AS (
    SELECT w.week, k.ended_by
    FROM (VALUES (1), (2)) w(week), (VALUES ('Customer'), ('Agent'), ('System'), ('Unknown')) k(ended_by)
)
SELECT CAST(g.week AS INTEGER) AS week, g.ended_by, CAST(count(k.week) AS BIGINT) AS calls
FROM grid g LEFT JOIN kinds k ON k.week = g.week AND k.ended_by = g.ended_by
GROUP BY g.week, g.ended_by
