-- Call-log lines the calls table does not use, with the first reason that applies.
, first_file AS (
    SELECT call_id, min(src_file) AS first_file FROM legs_in GROUP BY call_id
),
reasons AS (
    SELECT l.src_file, l.row_ord,
        CASE WHEN l.call_time = 'Totals' THEN 'footer'
             WHEN l.call_ts IS NULL THEN 'bad_time'
             WHEN l.direction IS NULL OR l.direction NOT IN ('Inbound', 'Inbound Queue') THEN 'not_inbound'
             WHEN l.call_id IS NULL THEN 'no_call_id'
             WHEN l.src_file > f.first_file THEN 'superseded'
        END AS reason
    FROM legs_timed l LEFT JOIN first_file f ON l.call_id = f.call_id
)
SELECT * FROM reasons WHERE reason IS NOT NULL
