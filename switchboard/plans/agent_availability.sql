-- Report-week abandons by agent state and zero polling; logged-out ones split by opening hours.
, tagged AS (
    SELECT week, agent_state, polling_attempts,
        CASE WHEN call_start IS NULL THEN NULL
             WHEN hour(call_start) < (CASE WHEN isodow(call_start) <= 6 THEN 8 ELSE 10 END) THEN 'before'
             WHEN hour(call_start) >= (CASE WHEN isodow(call_start) <= 5 THEN 20 WHEN isodow(call_start) = 6 THEN 18 ELSE 16 END) THEN 'after'
             ELSE 'during' END AS period
    FROM abandoned WHERE week IN (1, 2)
)
SELECT CAST(w.week AS INTEGER) AS week,
    CAST(count(*) FILTER (WHERE t.agent_state = 'Logged In') AS BIGINT) AS logged_in,
    CAST(count(*) FILTER (WHERE t.agent_state = 'Logged Out') AS BIGINT) AS logged_out,
    CAST(count(*) FILTER (WHERE t.polling_attempts = 0) AS BIGINT) AS zero_polling,
    CAST(count(*) FILTER (WHERE t.agent_state = 'Logged Out' AND t.period = 'before') AS BIGINT) AS out_before,
    CAST(count(*) FILTER (WHERE t.agent_state = 'Logged Out' AND t.period = 'during') AS BIGINT) AS out_during,
    CAST(count(*) FILTER (WHERE t.agent_state = 'Logged Out' AND t.period = 'after') AS BIGINT) AS out_after
FROM (VALUES (1), (2)) w(week) LEFT JOIN tagged t ON t.week = w.week
GROUP BY w.week
