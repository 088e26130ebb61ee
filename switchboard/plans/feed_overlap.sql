-- Contacts present in both feeds by time and caller match key.
, c AS (
    SELECT call_start AS ts,
        regexp_replace(regexp_replace(regexp_replace(from_number, '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS match_key
    FROM calls
),
a AS (
    SELECT call_start AS ts,
        regexp_replace(regexp_replace(regexp_replace(caller_id, '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS match_key
    FROM abandoned
),
cc AS (SELECT ts, match_key, count(*) AS calls FROM c WHERE ts IS NOT NULL AND match_key <> '' GROUP BY ALL),
ac AS (SELECT ts, match_key, count(*) AS abandons FROM a WHERE ts IS NOT NULL AND match_key <> '' GROUP BY ALL)
SELECT cc.ts, cc.match_key, CAST(calls AS BIGINT) AS calls, CAST(abandons AS BIGINT) AS abandons
FROM cc JOIN ac ON cc.ts = ac.ts AND cc.match_key = ac.match_key
