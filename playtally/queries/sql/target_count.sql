-- The rows that decide whether each run has anything to write.
WITH runs AS (
    SELECT *, started_at::DATE AS as_of,
           CASE job_name
               WHEN 'wau' THEN as_of - 7
               WHEN 'mau' THEN (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE
               ELSE as_of - 1
           END AS window_start,
           CASE job_name WHEN 'mau' THEN last_day(window_start) ELSE as_of - 1 END AS window_end
    FROM job_runs
    WHERE job_name IN ('dau', 'wau', 'mau', 'nru', 'retention')
),
visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
),
retained AS (
    SELECT curr_date AS day
    FROM log_register JOIN visits USING (game_id, uid)
    WHERE created_dt::DATE <= curr_date
),
counted AS (
    SELECT run_id, job_name, CASE job_name
        WHEN 'nru' THEN (SELECT count(*) FROM log_register WHERE created_dt::DATE = window_end)
        WHEN 'retention' THEN (SELECT count(*) FROM retained WHERE day = window_end)
        ELSE (SELECT count(*) FROM log_login
              WHERE created_dt::DATE BETWEEN window_start AND window_end)
    END AS target_count
    FROM runs
)
SELECT *, target_count > 0 AS would_write FROM counted
