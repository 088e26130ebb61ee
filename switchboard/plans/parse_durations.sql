-- Every distinct duration text in seconds under the strict and lenient rules.
, texts AS (
    SELECT ringing AS t FROM call_legs UNION SELECT talking FROM call_legs UNION SELECT waiting_time FROM abandoned_calls
)
SELECT t AS duration_text,
    CASE WHEN regexp_matches(t, '^\s*\d+:\d+:\d+\s*$')
         THEN CAST(regexp_extract(t, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(t, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
            + CAST(regexp_extract(t, '(\d+):(\d+):(\d+)', 3) AS BIGINT)
         ELSE 0 END AS strict_sec,
    CASE WHEN regexp_matches(t, '^\s*\d+:\d+:\d+\s*$')
         THEN CAST(regexp_extract(t, '(\d+):(\d+):(\d+)', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(t, '(\d+):(\d+):(\d+)', 2) AS BIGINT) * 60
            + CAST(regexp_extract(t, '(\d+):(\d+):(\d+)', 3) AS BIGINT)
         WHEN regexp_matches(t, '^\s*\d+:\d+\s*$')
         THEN CAST(regexp_extract(t, '(\d+):(\d+)', 1) AS BIGINT) * 60 + CAST(regexp_extract(t, '(\d+):(\d+)', 2) AS BIGINT)
         WHEN regexp_matches(t, '^\s*\d+\s*$') THEN CAST(trim(t) AS BIGINT)
    END AS lenient_sec
FROM texts
