-- Active users of every month.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
)
SELECT env_code, game_id, country_code, os_code,
       date_trunc('month', day)::DATE AS login_start_date, last_day(day) AS login_end_date,
       count(DISTINCT uid) AS login_count
FROM attributed
GROUP BY ALL
