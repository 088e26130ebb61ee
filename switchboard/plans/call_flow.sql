-- Steps between neighbouring stations of all calls' routes.
, own AS (
    SELECT l.* FROM legs_in l JOIN (SELECT call_id, min(src_file) AS src_file FROM legs_in GROUP BY call_id) USING (call_id, src_file)
),
stations AS (
    SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY call_ts, row_ord) AS n, to_number AS station FROM own
    UNION ALL SELECT DISTINCT call_id, 0, 'start' FROM own
    UNION ALL SELECT call_id, count(*) + 1, 'end' FROM own GROUP BY call_id
)
SELECT a.station AS from_station, b.station AS to_station, count(*) AS steps, count(DISTINCT a.call_id) AS calls,
    count(DISTINCT a.call_id) FILTER (WHERE NOT is_answered) AS unanswered
FROM stations a JOIN stations b ON b.call_id = a.call_id AND b.n = a.n + 1 JOIN calls c ON c.call_id = a.call_id GROUP BY 1, 2
