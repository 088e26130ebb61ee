-- Callers abandoning two or more times in a report week, and those answered later that week.
, ab AS (
    SELECT week, call_start, customer_type,
        regexp_replace(regexp_replace(regexp_replace(caller_id, '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS key
    FROM abandoned WHERE week IN (1, 2) AND call_start IS NOT NULL
),
per_caller AS (
    SELECT week, key, count(*) AS abandons, min(call_start) AS first_abandon, bool_or(customer_type = 'trade') AS is_trade
    FROM ab WHERE key IS NOT NULL AND key NOT IN ('', 'anonymous') GROUP BY week, key
),
answered AS (
    SELECT week, key, max(call_start) AS last_answered FROM (
        SELECT week, call_start,
            regexp_replace(regexp_replace(regexp_replace(from_number, '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS key
        FROM calls WHERE week IN (1, 2) AND is_answered
    ) WHERE key IS NOT NULL AND key NOT IN ('', 'anonymous') GROUP BY week, key
),
counts AS (
    SELECT p.week, CASE WHEN p.is_trade THEN 'trade' ELSE 'retail' END AS customer_type,
        count(*) AS repeat_callers, sum(p.abandons) AS repeat_abandons,
        count(*) FILTER (WHERE a.last_answered > p.first_abandon) AS got_through
    FROM per_caller p LEFT JOIN answered a ON a.week = p.week AND a.key = p.key
    WHERE p.abandons >= 2 GROUP BY ALL
)
SELECT CAST(g.week AS INTEGER) AS week, g.customer_type, CAST(coalesce(c.repeat_callers, 0) AS BIGINT) AS repeat_callers,
    CAST(coalesce(c.repeat_abandons, 0) AS BIGINT) AS repeat_abandons, CAST(coalesce(c.got_through, 0) AS BIGINT) AS got_through
FROM (SELECT w.week, t.customer_type FROM (VALUES (1), (2)) w(week), (VALUES ('retail'), ('trade')) t(customer_type)) g
LEFT JOIN counts c ON c.week = g.week AND c.customer_type = g.customer_type
