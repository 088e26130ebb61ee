-- The two report weeks' dates, names and labels (whole-day weeks).
, d AS (SELECT max(CAST(call_start AS DATE)) AS d FROM calls),
p AS (
    SELECT 1 AS week, d - 6 AS start_date, d AS end_date, 'This Week' AS name FROM d
    UNION ALL
    SELECT 2, d - 13, d - 7, 'Last Week' FROM d
)
SELECT CAST(week AS INTEGER) AS week, CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date, name,
    strftime(start_date, '%d/%m/%Y') || ' - ' || strftime(end_date, '%d/%m/%Y') AS label
FROM p
