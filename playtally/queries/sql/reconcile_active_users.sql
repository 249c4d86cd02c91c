-- Each week and month that a successful run published, checked against the published days in it.
WITH users AS (
    SELECT DISTINCT env_code, game_id, COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
           uid, CAST(l.created_dt AS DATE) AS day
    FROM log_login l LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
), runs AS (
    SELECT job_name, started_at::DATE AS as_of, DATE_TRUNC('month', started_at)::DATE - 1 AS month_end
    FROM job_runs
    WHERE run_state = 'SUCCEEDED'
), windows AS (
    SELECT job_name AS metric, as_of - 7 AS login_start_date, as_of - 1 AS login_end_date
    FROM runs WHERE job_name = 'wau'
    UNION
    SELECT job_name, DATE_TRUNC('month', month_end)::DATE, month_end FROM runs WHERE job_name = 'mau'
), in_windows AS (
    SELECT *, IF(day + 1 IN (SELECT as_of FROM runs WHERE job_name = 'dau'), uid, NULL) AS daily_uid
    FROM users JOIN windows ON day BETWEEN login_start_date AND login_end_date
), groups AS (
    SELECT metric, login_start_date, login_end_date,
           COUNT(DISTINCT uid) AS users, MAX(day_users) AS at_least, COUNT(daily_uid) AS at_most
    FROM (
        SELECT *, COUNT(daily_uid) OVER (
            PARTITION BY metric, login_end_date, env_code, game_id, country_code, os_code, day
        ) AS day_users
        FROM in_windows
    )
    GROUP BY metric, login_start_date, login_end_date, env_code, game_id, country_code, os_code
)
SELECT metric, login_start_date, login_end_date, COUNT(*) AS published_rows,
       CAST(SUM(users) AS BIGINT) AS window_total, CAST(SUM(at_most) AS BIGINT) AS daily_total,
       COUNT(*) FILTER (users < at_least) AS too_low_groups,
       COUNT(*) FILTER (users > at_most) AS too_high_groups
FROM groups
GROUP BY ALL
