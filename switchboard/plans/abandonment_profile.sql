-- Abandons by queue, position, polling and agent state, plus wait distribution statistics.
, dims AS (
    SELECT 'queue' AS dimension, queue AS value FROM abandoned
    UNION ALL SELECT 'position', CAST(position AS VARCHAR) FROM abandoned
    UNION ALL SELECT 'polling_attempts', CAST(polling_attempts AS VARCHAR) FROM abandoned
    UNION ALL SELECT 'agent_state', agent_state FROM abandoned
),
s AS (
    SELECT avg(position) AS mean_position, avg(polling_attempts) AS mean_polling, count(wait_sec) AS wait_count,
        avg(wait_sec) AS wait_mean, stddev_samp(wait_sec) AS wait_stddev, min(wait_sec) AS wait_min,
        quantile_cont(wait_sec, 0.25) AS wait_q1, quantile_cont(wait_sec, 0.5) AS wait_median,
        quantile_cont(wait_sec, 0.75) AS wait_q3, max(wait_sec) AS wait_max,
        avg(wait_sec) FILTER (WHERE position = 1) AS p1, avg(wait_sec) FILTER (WHERE position = 2) AS p2,
        avg(wait_sec) FILTER (WHERE position = 3) AS p3, avg(wait_sec) FILTER (WHERE position = 4) AS p4,
        avg(wait_sec) FILTER (WHERE position = 5) AS p5, avg(wait_sec) FILTER (WHERE position = 6) AS p6,
        avg(wait_sec) FILTER (WHERE position = 7) AS p7, avg(wait_sec) FILTER (WHERE position = 8) AS p8,
        avg(wait_sec) FILTER (WHERE position = 9) AS p9, avg(wait_sec) FILTER (WHERE position = 10) AS p10
    FROM abandoned
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS measure FROM dims GROUP BY ALL
UNION ALL
SELECT 'stat', name, NULL, CAST(v AS DOUBLE) FROM s, LATERAL (VALUES
    ('mean_position', CAST(mean_position AS DOUBLE)), ('mean_polling', mean_polling), ('wait_count', wait_count),
    ('wait_mean', wait_mean), ('wait_stddev', wait_stddev), ('wait_min', wait_min), ('wait_q1', wait_q1),
    ('wait_median', wait_median), ('wait_q3', wait_q3), ('wait_max', wait_max),
    ('mean_wait_position_1', p1), ('mean_wait_position_2', p2), ('mean_wait_position_3', p3),
    ('mean_wait_position_4', p4), ('mean_wait_position_5', p5), ('mean_wait_position_6', p6),
    ('mean_wait_position_7', p7), ('mean_wait_position_8', p8), ('mean_wait_position_9', p9),
    ('mean_wait_position_10', p10)) t(name, v)
