-- Abandons whose national-style number is in the trade directory, and counts per week.
, names AS (
    SELECT national, arg_max(customer_name, (src_file, row_ord)) AS customer_name FROM (
        SELECT regexp_replace(regexp_replace(
                CASE WHEN regexp_matches(phone_number, '^\+?353') THEN '0' || regexp_replace(phone_number, '^\+?353', '')
                     ELSE phone_number END, '[ \-()]', '', 'g'), '\..*$', '') AS national,
            customer_name, src_file, row_ord
        FROM trade_numbers
    ) WHERE national <> '' GROUP BY national
),
hits AS (
    SELECT a.src_file, a.row_ord, a.week, a.caller_id, n.customer_name
    FROM abandoned a
    JOIN names n ON n.national = regexp_replace(regexp_replace(
        CASE WHEN regexp_matches(a.caller_id, '^\+?353') THEN '0' || regexp_replace(a.caller_id, '^\+?353', '')
             ELSE a.caller_id END, '[ \-()]', '', 'g'), '\..*$', '')
)
SELECT 'detail' AS grain, src_file, row_ord, week, caller_id, customer_name, CAST(NULL AS BIGINT) AS matches FROM hits
UNION ALL
SELECT 'week', NULL, NULL, CAST(w.week AS INTEGER), NULL, NULL, CAST(count(h.week) AS BIGINT)
FROM (VALUES (1), (2), (3)) w(week) LEFT JOIN hits h ON h.week = w.week GROUP BY w.week
