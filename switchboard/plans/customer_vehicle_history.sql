--STANDALONE
-- Versions of each customer's vehicle record with the time during which they held.
WITH last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_number, vehicle_number, received_at ORDER BY message_id DESC, line_no DESC) AS rn
        FROM (@FIXED_WIDTH_LINES@) WHERE reason IS NULL
    ) WHERE rn = 1
),
texts AS (
    SELECT *, concat_ws('|', coalesce(customer_full_name, '~'), coalesce(telephone_number, '~'), coalesce(email_address, '~'),
        coalesce(enquiry_creation_date::VARCHAR, '~'), coalesce(enquiry_number::VARCHAR, '~'), coalesce(deposit_date::VARCHAR, '~'),
        coalesce(invoice_date::VARCHAR, '~'), coalesce(model, '~'), coalesce(variant, '~'), coalesce(colour_code, '~'),
        coalesce(registration_number, '~')) AS fields
    FROM last
),
starts AS (
    SELECT * FROM (SELECT *, lag(fields) OVER (PARTITION BY customer_number, vehicle_number ORDER BY received_at) AS before FROM texts)
    WHERE before IS DISTINCT FROM fields
)
SELECT customer_number, vehicle_number, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
    customer_full_name, telephone_number, email_address, enquiry_creation_date, enquiry_number, deposit_date, invoice_date, model, variant,
    colour_code, registration_number
FROM starts WINDOW w AS (PARTITION BY customer_number, vehicle_number ORDER BY received_at)
