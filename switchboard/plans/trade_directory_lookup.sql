--STANDALONE
-- One directory name per phone match key, the last row by (src_file, row_ord) winning.
WITH keyed AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(phone_number, '[ \-.()]', '', 'g'),
               '^(\+353|00353|353)', ''), '^0', '') AS match_key, customer_name, src_file, row_ord
    FROM trade_numbers
),
last AS (
    SELECT match_key, arg_max(customer_name, (src_file, row_ord)) AS customer_name
    FROM keyed WHERE match_key IS NOT NULL AND match_key <> '' GROUP BY match_key
)
SELECT match_key,
    CASE WHEN trim(customer_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN customer_name END AS customer_name
FROM last
