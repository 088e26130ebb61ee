-- Cleaned calls and cleaned abandons over the raw export tables, as DuckDB
-- SQL.  Written independently of the Spark jobs to cross-check them; query
-- files of this folder append their SELECT to these common tables.
WITH legs_timed AS (
    SELECT *,
        CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d$')
             THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS call_ts
    FROM call_legs
),
legs_in AS (
    SELECT src_file, row_ord, call_id, call_ts, from_number, to_number, direction, status, activity,
        CASE WHEN regexp_matches(ringing, '^\s*\d+:\d+:\d+\s*$')
             THEN CAST(regexp_extract(ringing, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
                + CAST(regexp_extract(ringing, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
                + CAST(regexp_extract(ringing, '(\d+):(\d+):(\d+)', 3) AS BIGINT)
             ELSE 0 END AS ring_sec,
        CASE WHEN regexp_matches(talking, '^\s*\d+:\d+:\d+\s*$')
             THEN CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
                + CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
                + CAST(regexp_extract(talking, '(\d+):(\d+):(\d+)', 3) AS BIGINT)
             ELSE 0 END AS talk_sec,
        CASE WHEN regexp_matches(caller, '^[0-9]') THEN 'retail' WHEN caller <> '' THEN 'trade' END AS leg_class
    FROM (SELECT *, trim(split_part(split_part(substr(activity, strpos(activity, 'Inbound:') + 8), '→', 1), '(', 1),
                         ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS named,
                 CASE WHEN contains(activity, 'Inbound:') THEN named END AS caller
          FROM legs_timed)
    WHERE call_ts IS NOT NULL AND direction IN ('Inbound', 'Inbound Queue') AND call_id IS NOT NULL
),
per_file AS (
    SELECT call_id, src_file,
        min(call_ts) AS call_start,
        arg_min(from_number, CASE WHEN from_number IS NOT NULL THEN row_ord END) AS from_number,
        arg_min(to_number, CASE WHEN to_number IS NOT NULL THEN row_ord END) AS to_number,
        coalesce(string_agg(DISTINCT direction, ',' ORDER BY direction), '') AS directions,
        coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses,
        sum(ring_sec)::BIGINT AS ringing_total_sec,
        sum(talk_sec)::BIGINT AS talking_total_sec,
        CASE WHEN bool_or(leg_class = 'trade') THEN 'trade'
             WHEN bool_or(leg_class = 'retail') THEN 'retail'
             ELSE @DEFAULT_TYPE@ END AS customer_type,
        coalesce(string_agg(DISTINCT activity, ' | ' ORDER BY activity), '') AS call_activity_details
    FROM legs_in
    GROUP BY call_id, src_file
),
calls_unweeked AS (
    SELECT call_id, call_start, from_number, to_number, directions, statuses, ringing_total_sec,
        talking_total_sec, customer_type, call_activity_details,
        talking_total_sec > 0 AS is_answered,
        talking_total_sec = 0 AND ringing_total_sec > 0 AS is_abandoned,
        CAST(call_start AS DATE) AS date,
        dayname(call_start) AS day_name,
        CAST(date_trunc('week', call_start) AS DATE) AS week_start
    FROM (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY src_file) AS rn FROM per_file)
    WHERE rn = 1 AND @CALLS_FILTER@
),
anchor AS (
    SELECT @ANCHOR@ AS d FROM calls_unweeked
),
calls AS (
    SELECT c.call_id, c.call_start, c.from_number, c.to_number, c.directions, c.statuses,
        c.ringing_total_sec, c.talking_total_sec, c.customer_type, c.call_activity_details,
        c.is_answered, c.is_abandoned, c.date, c.day_name,
        CAST(CASE WHEN date_diff('day', CAST(c.call_start AS DATE), a.d) BETWEEN 0 AND 6 THEN 1
                  WHEN date_diff('day', CAST(c.call_start AS DATE), a.d) BETWEEN 7 AND 13 THEN 2
                  ELSE 3 END AS INTEGER) AS week,
        c.week_start
    FROM calls_unweeked c, anchor a
),
ab_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY caller_id, call_time ORDER BY src_file, row_ord) AS rn
        FROM (SELECT * REPLACE (regexp_replace(caller_id, '\.0$', '') AS caller_id) FROM abandoned_calls)
    ) WHERE rn = 1
),
ab_clean AS (
    SELECT src_file, row_ord,
        CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d$')
             THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS call_start,
        caller_id, queue,
        CASE WHEN regexp_matches(waiting_time, '^\s*\d+:\d+:\d+\s*$')
             THEN CAST(regexp_extract(waiting_time, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
                + CAST(regexp_extract(waiting_time, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
                + CAST(regexp_extract(waiting_time, '(\d+):(\d+):(\d+)', 3) AS BIGINT)
             ELSE 0 END AS wait_sec,
        agent_state,
        CASE WHEN regexp_matches(polling_attempts, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(polling_attempts) AS INTEGER) END AS polling_attempts,
        CASE WHEN regexp_matches(position, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(position) AS INTEGER) END AS position
    FROM ab_first
),
trade_keys AS (
    SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(from_number, '[ \-.()]', '', 'g'),
                    '^(\+353|00353|353)', ''), '^0', '') AS match_key
    FROM calls WHERE customer_type = 'trade'
),
abandoned AS (
    SELECT b.src_file, b.row_ord, b.call_start, b.caller_id, b.queue, b.wait_sec, b.agent_state,
        b.polling_attempts, b.position,
        CASE WHEN k.match_key IS NOT NULL THEN 'trade' ELSE 'retail' END AS customer_type,
        CAST(CASE WHEN date_diff('day', CAST(b.call_start AS DATE), a.d) BETWEEN 0 AND 6 THEN 1
                  WHEN date_diff('day', CAST(b.call_start AS DATE), a.d) BETWEEN 7 AND 13 THEN 2
                  ELSE 3 END AS INTEGER) AS week
    FROM ab_clean b
    CROSS JOIN anchor a
    LEFT JOIN trade_keys k
      ON k.match_key NOT IN ('', 'anonymous')
     AND k.match_key = regexp_replace(regexp_replace(regexp_replace(b.caller_id, '[ \-.()]', '', 'g'),
                    '^(\+353|00353|353)', ''), '^0', '')
    WHERE @ABANDONED_FILTER@
)
