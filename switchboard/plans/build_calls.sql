-- The cleaned calls table, week-numbered.
SELECT * FROM calls
