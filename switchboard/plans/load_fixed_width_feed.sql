--STANDALONE
-- One customer-vehicle row per key from the last accepted feed line.
SELECT customer_number, vehicle_number, customer_full_name, telephone_number, email_address, enquiry_creation_date,
    enquiry_number, deposit_date, invoice_date, model, variant, colour_code, registration_number
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_number, vehicle_number
                                 ORDER BY received_at DESC, message_id DESC, line_no DESC) AS rn
    FROM (@FIXED_WIDTH_LINES@) WHERE reason IS NULL
) WHERE rn = 1
