-- Calls labelled by the first character of the caller id.
SELECT call_id, from_number,
    CASE WHEN from_number IS NULL THEN NULL WHEN regexp_matches(from_number, '^[0-9]') THEN 'Retail' ELSE 'Trade Customer' END AS label
FROM calls
