-- What the five jobs find and write on New Year's Day.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
),
visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
),
jobs(job_name, window_start, window_end) AS (
    VALUES ('dau', DATE '2023-12-31', DATE '2023-12-31'),
           ('wau', DATE '2023-12-25', DATE '2023-12-31'),
           ('mau', DATE '2023-12-01', DATE '2023-12-31'),
           ('nru', DATE '2023-12-31', DATE '2023-12-31'),
           ('retention', DATE '2023-12-31', DATE '2023-12-31')
),
written AS (
    SELECT job_name, count(DISTINCT uid) AS n
    FROM jobs JOIN attributed ON day BETWEEN window_start AND window_end
    WHERE job_name IN ('dau', 'wau', 'mau')
    GROUP BY job_name, env_code, game_id, country_code, os_code
    UNION ALL
    SELECT 'nru', count(DISTINCT uid)
    FROM log_register
    WHERE created_dt::DATE = DATE '2023-12-31'
    GROUP BY env_code, game_id, country_code
    UNION ALL
    SELECT 'retention', count(*)
    FROM log_register JOIN visits USING (game_id, uid)
    WHERE curr_date = DATE '2023-12-31' AND created_dt::DATE <= curr_date
    GROUP BY game_id, env_code, created_dt::DATE
)
SELECT *,
       CASE job_name
           WHEN 'nru' THEN (SELECT count(*) FROM log_register WHERE created_dt::DATE = window_end)
           ELSE (SELECT count(*) FROM log_login
                 WHERE created_dt::DATE BETWEEN window_start AND window_end)
       END AS source_rows,
       (SELECT count(*) FROM written w WHERE w.job_name = j.job_name) AS rows_written,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM written w WHERE w.job_name = j.job_name)
           AS count_total
FROM jobs j
