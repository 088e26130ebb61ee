-- The cleaned, deduplicated and tagged abandoned table.
SELECT * FROM abandoned
