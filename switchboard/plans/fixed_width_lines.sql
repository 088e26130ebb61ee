--STANDALONE
-- Every data line of the mailed fixed-width feed with its fields, status and reason.
WITH raw_lines AS (
    SELECT message_id, received_at, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS line_no, unnest(parts) AS raw
    FROM (SELECT message_id, received_at, string_split(body, chr(10)) AS parts FROM mail_messages WHERE body IS NOT NULL)
),
lines AS (
    SELECT message_id, received_at, line_no, rpad(regexp_replace(raw, '\r$', ''), 420, ' ') AS l
    FROM raw_lines WHERE line_no > 0 AND NOT regexp_full_match(regexp_replace(raw, '\r$', ''), '\s*')
),
fields AS (
    SELECT message_id, received_at, line_no,
        trim(substr(l, 1, 17)) AS customer_number, trim(substr(l, 18, 136)) AS customer_full_name,
        trim(substr(l, 154, 31)) AS telephone_number, trim(substr(l, 185, 101)) AS email_address,
        trim(substr(l, 286, 31)) AS enquiry_creation_date, trim(substr(l, 317, 6)) AS enquiry_number,
        trim(substr(l, 323, 13)) AS deposit_date, trim(substr(l, 336, 22)) AS invoice_date,
        trim(substr(l, 358, 6)) AS vehicle_number, trim(substr(l, 364, 16)) AS model,
        trim(substr(l, 380, 16)) AS variant, trim(substr(l, 396, 16)) AS colour_code,
        trim(substr(l, 412, 9)) AS registration_number
    FROM lines
),
parsed AS (
    SELECT message_id, received_at, line_no,
        CASE WHEN regexp_full_match(customer_number, '[0-9]+') THEN CAST(customer_number AS BIGINT) END AS customer_number,
        CASE WHEN regexp_full_match(vehicle_number, '[0-9]+') THEN CAST(vehicle_number AS BIGINT) END AS vehicle_number,
        CASE WHEN regexp_full_match(enquiry_number, '[0-9]+') THEN CAST(enquiry_number AS BIGINT) END AS enquiry_number,
        nullif(customer_full_name, '') AS customer_full_name, nullif(telephone_number, '') AS telephone_number,
        nullif(email_address, '') AS email_address,
        CAST(try_strptime(nullif(enquiry_creation_date, ''), '%d/%m/%Y') AS DATE) AS enquiry_creation_date,
        CAST(try_strptime(nullif(deposit_date, ''), '%d/%m/%Y') AS DATE) AS deposit_date,
        CAST(try_strptime(nullif(invoice_date, ''), '%d/%m/%Y') AS DATE) AS invoice_date,
        nullif(model, '') AS model, nullif(variant, '') AS variant, nullif(colour_code, '') AS colour_code,
        nullif(registration_number, '') AS registration_number,
        (customer_number <> '' AND NOT regexp_full_match(customer_number, '[0-9]+'))
            OR (enquiry_number <> '' AND NOT regexp_full_match(enquiry_number, '[0-9]+'))
            OR (vehicle_number <> '' AND NOT regexp_full_match(vehicle_number, '[0-9]+')) AS bad
    FROM fields
)
SELECT *, CASE WHEN bad THEN 'bad_integer' WHEN customer_number IS NULL OR vehicle_number IS NULL THEN 'missing_key' END AS reason
FROM parsed
