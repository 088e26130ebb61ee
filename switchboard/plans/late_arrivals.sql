-- Contacts of each week by the weekly delivery that brought them first.
, ab_timed AS (
    SELECT src_file, regexp_replace(caller_id, '\.0$', '') AS caller_id, call_time,
        CASE WHEN regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d$')
             THEN try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM abandoned_calls
),
files AS (
    SELECT 'calls' AS feed, src_file, date_trunc('week', max(call_ts)) AS d FROM legs_timed GROUP BY src_file
    UNION ALL SELECT 'abandoned', src_file, date_trunc('week', max(ts)) FROM ab_timed GROUP BY src_file
),
held AS (
    SELECT 'calls' AS feed, [call_id] AS contact, src_file, call_ts AS ts FROM legs_in
    UNION ALL SELECT 'abandoned', [caller_id, call_time], src_file, ts FROM ab_timed WHERE ts IS NOT NULL
),
first_seen AS (
    SELECT feed, contact, date_trunc('week', min(ts)) AS w, min(d) AS d FROM held JOIN files USING (feed, src_file) GROUP BY feed, contact
),
counted AS (SELECT feed, w, d, count(*) AS arrived FROM first_seen GROUP BY ALL)
SELECT feed, CAST(w AS DATE) AS week_start, CAST(d AS DATE) AS delivered_week, arrived,
    CAST(sum(arrived) OVER (PARTITION BY feed, w ORDER BY d) AS BIGINT) AS known,
    100.0 * sum(arrived) OVER (PARTITION BY feed, w ORDER BY d) / sum(arrived) OVER (PARTITION BY feed, w) AS known_pct
FROM counted
