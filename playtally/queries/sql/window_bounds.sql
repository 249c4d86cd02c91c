-- Each run's window, and whether a successful run had covered it.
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
)
SELECT run_id, job_name, as_of, window_start, window_end,
       EXISTS (
           SELECT 1 FROM runs e
           WHERE e.job_name = r.job_name AND e.window_end = r.window_end
             AND e.run_state = 'SUCCEEDED'
             AND (e.started_at < r.started_at OR e.started_at = r.started_at AND e.run_id < r.run_id)
       ) AS is_rerun
FROM runs r
