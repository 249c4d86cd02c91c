-- Daily active accounts against the same weekday of four earlier weeks.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
daily AS (
    SELECT env_code, game_id, day, count(DISTINCT uid) AS n FROM logins GROUP BY ALL
),
dates AS (
    SELECT DISTINCT env_code, game_id, day + unnest([7, 14, 21, 28]) AS report_date FROM daily
),
compared AS (
    SELECT env_code, game_id, report_date,
           max(coalesce(n, 0)) FILTER (day = report_date) AS active_users,
           median(coalesce(n, 0)) FILTER (day < report_date) AS baseline
    FROM (SELECT *, report_date - unnest([0, 7, 14, 21, 28]) AS day FROM dates)
    LEFT JOIN daily USING (env_code, game_id, day)
    GROUP BY ALL
)
SELECT *, active_users / baseline AS ratio,
       CASE WHEN ratio <= 0.5 THEN 'drop' WHEN ratio >= 2 THEN 'spike' ELSE 'normal' END AS verdict
FROM compared
WHERE baseline > 0 AND report_date <= DATE '2024-03-31'
