-- Calls upgraded to trade when the caller's digit key is a client-list phone (merged into an empty store).
, client_keys AS (
    SELECT DISTINCT k FROM (
        SELECT regexp_replace(regexp_replace(p, '\.0', '', 'g'), '[^0-9]', '', 'g') AS k
        FROM (SELECT account_telephone_number AS p FROM client_accounts
              UNION ALL SELECT sales_telephone_number FROM client_accounts
              UNION ALL SELECT mobile_number FROM client_accounts)
    ) WHERE k IS NOT NULL AND k NOT IN ('', '0')
)
SELECT c.call_id, c.call_start, c.from_number,
    CASE WHEN k.k IS NOT NULL THEN 'trade' ELSE c.customer_type END AS customer_type, c.week, c.call_activity_details
FROM calls c
LEFT JOIN client_keys k ON k.k = regexp_replace(regexp_replace(c.from_number, '\.0', '', 'g'), '[^0-9]', '', 'g')
