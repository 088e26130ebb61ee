-- Match, national and digits keys of every distinct phone text.
, texts AS (
    SELECT from_number AS phone_text FROM call_legs WHERE from_number IS NOT NULL
    UNION
    SELECT caller_id FROM abandoned_calls WHERE caller_id IS NOT NULL
    UNION
    SELECT phone_number FROM trade_numbers WHERE phone_number IS NOT NULL
)
SELECT phone_text,
    regexp_replace(regexp_replace(regexp_replace(phone_text, '[ \-.()]', '', 'g'), '^(\+353|00353|353)', ''), '^0', '') AS match_key,
    regexp_replace(regexp_replace(regexp_replace(phone_text, '^\+?353', '0'), '[ \-()]', '', 'g'), '\..*$', '') AS national_key,
    regexp_replace(regexp_replace(phone_text, '\.0', '', 'g'), '[^0-9]', '', 'g') AS digits_key
FROM texts
