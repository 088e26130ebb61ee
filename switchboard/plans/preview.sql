-- First ten report-week rows of each cleaned feed, with the feed's report-week row count.
, c AS (
    SELECT call_id AS id, call_start AS ts, from_number AS number, customer_type,
        row_number() OVER (ORDER BY call_start, call_id) AS rk, count(*) OVER () AS n
    FROM calls WHERE week IN (1, 2)
),
a AS (
    SELECT src_file || ':' || CAST(row_ord AS VARCHAR) AS id, call_start AS ts, caller_id AS number, customer_type,
        row_number() OVER (ORDER BY call_start, src_file, row_ord) AS rk, count(*) OVER () AS n
    FROM abandoned WHERE week IN (1, 2)
)
SELECT 'calls' AS feed, CAST(rk AS INTEGER) AS rank, id, ts, number, customer_type, CAST(n AS BIGINT) AS "rows" FROM c WHERE rk <= 10
UNION ALL
SELECT 'abandoned', CAST(rk AS INTEGER), id, ts, number, customer_type, CAST(n AS BIGINT) FROM a WHERE rk <= 10
