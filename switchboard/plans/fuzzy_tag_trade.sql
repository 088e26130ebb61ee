-- Abandons tagged trade when their match key is at least 80% similar to a trade caller's key (all pairs).
, known AS (SELECT match_key FROM trade_keys WHERE match_key IS NOT NULL AND match_key NOT IN ('', 'anonymous')),
keyed AS (
    SELECT src_file, row_ord, regexp_replace(regexp_replace(regexp_replace(caller_id, '[ \-.()]', '', 'g'),
               '^(\+353|00353|353)', ''), '^0', '') AS match_key
    FROM abandoned
),
scored AS (
    SELECT k.match_key, max(1.0 - levenshtein(k.match_key, n.match_key) / greatest(length(k.match_key), length(n.match_key))) AS best
    FROM (SELECT DISTINCT match_key FROM keyed WHERE match_key IS NOT NULL AND match_key <> '') k, known n
    GROUP BY k.match_key
)
SELECT k.src_file, k.row_ord, k.match_key, coalesce(s.best >= 0.8 - 1e-12, false) AS fuzzy_trade, CAST(s.best AS DOUBLE) AS best
FROM keyed k LEFT JOIN scored s ON s.match_key = k.match_key
WHERE k.match_key IS NOT NULL AND k.match_key <> ''
