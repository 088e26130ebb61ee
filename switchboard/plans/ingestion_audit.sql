--STANDALONE
-- One audit row per feed message of two or more body lines.
WITH per_msg AS (
    SELECT message_id, count(*) AS extracted, count(*) FILTER (WHERE reason IS NULL) AS inserted,
        count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
    FROM (@FIXED_WIDTH_LINES@) GROUP BY message_id
)
SELECT m.message_id AS email_id, m.received_at, TIMESTAMP '2026-02-10 09:00:00' AS processed_at, m.body AS raw_body,
    CAST(coalesce(p.extracted, 0) AS INTEGER) AS rows_extracted, CAST(coalesce(p.inserted, 0) AS INTEGER) AS rows_inserted,
    CASE WHEN coalesce(p.rejected, 0) = 0 THEN 'success' WHEN coalesce(p.inserted, 0) > 0 THEN 'partial' ELSE 'failed' END AS status,
    CASE WHEN coalesce(p.rejected, 0) > 0 THEN CAST(p.rejected AS VARCHAR) END AS error
FROM mail_messages m LEFT JOIN per_msg p ON p.message_id = m.message_id
WHERE m.body IS NOT NULL AND len(string_split(m.body, chr(10))) >= 2
