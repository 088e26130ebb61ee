-- Trade abandons of the report weeks with the directory name, newest first within each week.
, dir_keyed AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(phone_number, '[ \-.()]', '', 'g'),
               '^(\+353|00353|353)', ''), '^0', '') AS match_key, customer_name, src_file, row_ord
    FROM trade_numbers
),
lookup AS (
    SELECT match_key, arg_max(customer_name, (src_file, row_ord)) AS customer_name
    FROM dir_keyed WHERE match_key IS NOT NULL AND match_key <> '' GROUP BY match_key
),
named AS (
    SELECT a.src_file, a.row_ord, a.call_start, a.caller_id, upper(l.customer_name) AS customer_name, a.wait_sec, a.week
    FROM abandoned a
    JOIN lookup l ON l.match_key = regexp_replace(regexp_replace(regexp_replace(a.caller_id, '[ \-.()]', '', 'g'),
               '^(\+353|00353|353)', ''), '^0', '')
    WHERE a.customer_type = 'trade' AND a.week IN (1, 2) AND l.customer_name IS NOT NULL
      AND trim(l.customer_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> ''
      AND lower(trim(l.customer_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) <> 'unknown'
)
SELECT CAST(row_number() OVER (PARTITION BY week ORDER BY call_start DESC NULLS LAST, src_file, row_ord) AS INTEGER) AS rank,
    src_file, row_ord, call_start, caller_id, customer_name, wait_sec, week
FROM named
