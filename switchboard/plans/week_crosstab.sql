-- Calls per week by customer type and by answered, with the week's first and last call time.
SELECT CAST(week AS INTEGER) AS week,
    CAST(count(*) FILTER (WHERE customer_type = 'retail') AS BIGINT) AS retail,
    CAST(count(*) FILTER (WHERE customer_type = 'trade') AS BIGINT) AS trade,
    CAST(count(*) FILTER (WHERE is_answered) AS BIGINT) AS answered,
    CAST(count(*) FILTER (WHERE NOT is_answered) AS BIGINT) AS not_answered,
    min(call_start) AS first_ts, max(call_start) AS last_ts
FROM calls GROUP BY week
