-- Row counts of the four exported feeds: cleaned calls, cleaned abandons, raw legs and raw abandon lines.
SELECT 'calls' AS output, CAST((SELECT count(*) FROM calls) AS BIGINT) AS "rows"
UNION ALL SELECT 'abandoned', (SELECT count(*) FROM abandoned)
UNION ALL SELECT 'raw_legs', (SELECT count(*) FROM call_legs)
UNION ALL SELECT 'raw_abandoned', (SELECT count(*) FROM abandoned_calls)
