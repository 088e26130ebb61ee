-- Directory names that differ from the most used company name of calls on the same phone key.
, dir_keyed AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(phone_number, '[ \-.()]', '', 'g'),
               '^(\+353|00353|353)', ''), '^0', '') AS match_key, customer_name, src_file, row_ord
    FROM trade_numbers
),
lookup AS (
    SELECT match_key, CASE WHEN trim(n, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN n END AS customer_name
    FROM (SELECT match_key, arg_max(customer_name, (src_file, row_ord)) AS n FROM dir_keyed
          WHERE match_key IS NOT NULL AND match_key <> '' GROUP BY match_key)
),
named AS (
    SELECT from_number,
        CASE WHEN NOT regexp_matches(call_activity_details, 'Inbound:\s*([^→(|]*)') THEN 'Unknown'
             WHEN trim(regexp_extract(call_activity_details, 'Inbound:\s*([^→(|]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '' THEN 'Unknown'
             WHEN regexp_matches(trim(regexp_extract(call_activity_details, 'Inbound:\s*([^→(|]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^[0-9+]+$') THEN 'Unknown'
             ELSE trim(regexp_extract(call_activity_details, 'Inbound:\s*([^→(|]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) END AS name
    FROM calls WHERE customer_type = 'trade' AND from_number IS NOT NULL
),
counted AS (SELECT from_number, name, count(*) AS n FROM named GROUP BY ALL),
derived AS (
    SELECT from_number, name AS customer_name, total AS calls FROM (
        SELECT *, sum(n) OVER (PARTITION BY from_number) AS total,
            row_number() OVER (PARTITION BY from_number ORDER BY n DESC, name) AS rn FROM counted
    ) WHERE rn = 1 AND lower(name) <> 'anonymous' AND lower(from_number) <> 'anonymous'
),
per_key AS (
    SELECT match_key, arg_min(customer_name, (-calls, customer_name)) AS call_name, sum(calls) AS calls FROM (
        SELECT regexp_replace(regexp_replace(regexp_replace(from_number, '[ \-.()]', '', 'g'),
                   '^(\+353|00353|353)', ''), '^0', '') AS match_key, customer_name, calls
        FROM derived
    ) WHERE match_key IS NOT NULL AND match_key <> '' GROUP BY match_key
)
SELECT l.match_key, l.customer_name AS directory_name, p.call_name, CAST(p.calls AS BIGINT) AS calls
FROM lookup l JOIN per_key p ON p.match_key = l.match_key
WHERE l.customer_name IS NOT NULL
  AND lower(trim(l.customer_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) <> 'unknown'
  AND lower(trim(p.call_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) <> 'unknown'
  AND lower(trim(l.customer_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))
   <> lower(trim(p.call_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))
