--STANDALONE
-- The nested report log flattened to one row per entry and week.
SELECT entry_seq, report_date, 'this_week' AS slot, this_week.start_date AS start_date, this_week.end_date AS end_date,
    this_week.retail AS retail, this_week.trade AS trade, this_week.abandoned AS abandoned, this_week.total AS total
FROM logged_reports WHERE this_week IS NOT NULL
UNION ALL
SELECT entry_seq, report_date, 'last_week', last_week.start_date, last_week.end_date,
    last_week.retail, last_week.trade, last_week.abandoned, last_week.total
FROM logged_reports WHERE last_week IS NOT NULL
