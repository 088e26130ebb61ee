--STANDALONE
-- Directory phones and names replaced by short MD5 pseudonyms of the trimmed value.
WITH t AS (
    SELECT phone_number, customer_name,
        trim(phone_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS p,
        trim(customer_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS n
    FROM trade_numbers
)
SELECT phone_number, customer_name,
    CASE WHEN phone_number IS NULL OR p = '' THEN phone_number ELSE '+3538' || substr(md5(p), 1, 8) END AS phone_pseudonym,
    CASE WHEN customer_name IS NULL OR n = '' THEN customer_name
         WHEN lower(n) = 'unknown' THEN n
         ELSE 'CUSTOMER ' || upper(substr(md5(n), 1, 6)) END AS name_pseudonym
FROM t
