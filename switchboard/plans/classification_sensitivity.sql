-- Customer-type counts over the two report weeks: unclassified calls as 'unknown' against the retail default.
, lastd AS (SELECT max(CAST(call_start AS DATE)) AS d FROM calls),
in_range AS (SELECT c.customer_type FROM calls c, lastd l WHERE CAST(c.call_start AS DATE) BETWEEN l.d - 13 AND l.d),
both_rules AS (
    SELECT 'retail_default' AS rule, CASE WHEN customer_type = 'unknown' THEN 'retail' ELSE customer_type END AS t FROM in_range
    UNION ALL SELECT 'unknown_default', customer_type FROM in_range
)
SELECT t AS customer_type, CAST(count(*) FILTER (WHERE rule = 'retail_default') AS BIGINT) AS with_retail_default,
    CAST(count(*) FILTER (WHERE rule = 'unknown_default') AS BIGINT) AS with_unknown_default,
    CAST(count(*) FILTER (WHERE rule = 'unknown_default') - count(*) FILTER (WHERE rule = 'retail_default') AS BIGINT) AS difference
FROM both_rules GROUP BY t
