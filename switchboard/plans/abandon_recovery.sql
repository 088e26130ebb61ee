-- Callers who gave up, by whether and how they were spoken to later.
, spoken AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(from_number, '\.0$', ''), '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS k, call_start AS ts, 0 AS back FROM calls WHERE is_answered
    UNION ALL
    SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(to_number, '\.0$', ''), '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', ''), call_ts, 1 FROM legs_timed
    WHERE call_ts IS NOT NULL AND direction = 'Outbound' AND regexp_matches(talking, '^\s*\d+:\d+:\d+\s*$') AND regexp_matches(talking, '[1-9]')
),
waiting AS (
    SELECT src_file, row_ord, call_start, customer_type, regexp_replace(regexp_replace(regexp_replace(regexp_replace(caller_id, '\.0$', ''), '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS k FROM abandoned WHERE call_start IS NOT NULL AND k NOT IN ('', 'anonymous')
),
first_talk AS (
    SELECT w.src_file, w.row_ord, min({'ts': s.ts, 'back': s.back}) AS s FROM waiting w JOIN spoken s ON s.k = w.k AND s.ts >= w.call_start GROUP BY 1, 2
)
SELECT CAST(date_trunc('week', call_start) AS DATE) AS week_start, customer_type, count(*) AS abandons,
    count(*) FILTER (WHERE s.back = 0) AS called_again, count(*) FILTER (WHERE s.back = 1) AS called_back,
    count(*) FILTER (WHERE s IS NULL) AS unreached, median(date_diff('second', call_start, s.ts)) AS median_sec
FROM waiting LEFT JOIN first_talk USING (src_file, row_ord) GROUP BY 1, 2
