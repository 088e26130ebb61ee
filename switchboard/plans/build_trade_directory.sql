-- Each trade caller's most frequent company name, with the national phone key.
, named AS (
    SELECT from_number,
        CASE WHEN NOT regexp_matches(call_activity_details, 'Inbound:\s*([^→(|]*)') THEN 'Unknown'
             WHEN trim(regexp_extract(call_activity_details, 'Inbound:\s*([^→(|]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '' THEN 'Unknown'
             WHEN regexp_matches(trim(regexp_extract(call_activity_details, 'Inbound:\s*([^→(|]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^[0-9+]+$') THEN 'Unknown'
             ELSE trim(regexp_extract(call_activity_details, 'Inbound:\s*([^→(|]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) END AS name
    FROM calls WHERE customer_type = 'trade' AND from_number IS NOT NULL
),
counted AS (SELECT from_number, name, count(*) AS n FROM named GROUP BY ALL),
winners AS (
    SELECT from_number, name AS customer_name, total FROM (
        SELECT *, sum(n) OVER (PARTITION BY from_number) AS total,
            row_number() OVER (PARTITION BY from_number ORDER BY n DESC, name) AS rn FROM counted
    ) WHERE rn = 1
)
SELECT from_number,
    regexp_replace(regexp_replace(
        CASE WHEN regexp_matches(from_number, '^\+?353') THEN '0' || regexp_replace(from_number, '^\+?353', '')
             ELSE from_number END, '[ \-()]', '', 'g'), '\..*$', '') AS phone_number,
    customer_name, CAST(total AS BIGINT) AS calls
FROM winners WHERE lower(customer_name) <> 'anonymous' AND lower(from_number) <> 'anonymous'
