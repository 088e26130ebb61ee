-- Answered calls whose caller made contact again within seven days.
, contacts AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(from_number, '\.0$', ''), '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS k, call_start AS ts FROM calls UNION ALL SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(caller_id, '\.0$', ''), '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', ''), call_start FROM abandoned
),
judged AS (
    SELECT call_id, call_start, customer_type, regexp_replace(regexp_replace(regexp_replace(regexp_replace(from_number, '\.0$', ''), '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS k FROM calls
    WHERE is_answered AND call_start <= (SELECT max(call_start) FROM calls) - INTERVAL 7 DAY AND k NOT IN ('', 'anonymous')
),
again AS (
    SELECT DISTINCT call_id FROM judged j JOIN contacts c ON c.k = j.k AND c.ts > j.call_start AND c.ts <= j.call_start + INTERVAL 7 DAY
)
SELECT CAST(date_trunc('week', call_start) AS DATE) AS week_start, customer_type, count(*) AS answered, count(a.call_id) AS repeated,
    100.0 * count(a.call_id) / count(*) AS repeated_pct
FROM judged j LEFT JOIN again a ON a.call_id = j.call_id GROUP BY 1, 2
