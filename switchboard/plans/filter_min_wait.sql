-- Abandons that waited longer than 20 seconds.
SELECT src_file, row_ord, wait_sec FROM abandoned WHERE wait_sec > 20
