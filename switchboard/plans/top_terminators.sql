--STANDALONE
-- The ten parties most often named after 'Ended by' over calls of every direction.
WITH legs AS (
    SELECT call_id, activity FROM call_legs
    WHERE regexp_matches(call_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
      AND try_strptime(replace(call_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND call_id IS NOT NULL
),
calls AS (
    SELECT call_id, coalesce(string_agg(DISTINCT activity, ' | ' ORDER BY activity), '') AS activities
    FROM legs GROUP BY call_id
),
parties AS (
    SELECT trim(regexp_extract(activities, 'Ended by ([^:]+)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS party
    FROM calls WHERE regexp_matches(activities, 'Ended by ([^:]+)')
),
counted AS (SELECT party, count(*) AS calls FROM parties WHERE party <> '' GROUP BY party)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, party) AS INTEGER) AS rank, party, CAST(calls AS BIGINT) AS calls
FROM counted ORDER BY calls DESC, party LIMIT 10
