-- Calls without administrative caller lines.
SELECT call_id, from_number FROM calls
WHERE from_number IS NULL OR NOT (contains(from_number, 'Admin Main DID') OR contains(from_number, 'Admin Divert'))
