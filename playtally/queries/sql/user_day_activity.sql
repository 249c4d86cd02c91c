-- Logins per account, day, country and system.
SELECT env_code, game_id, uid, created_dt::DATE AS login_date,
       coalesce(country, 'XX') AS country_code, os_code, count(*) AS login_rows,
       min(created_dt) AS first_login_at, max(created_dt) AS last_login_at
FROM log_login
LEFT JOIN (
    SELECT DISTINCT uid, env_code, game_id, coalesce(country_code, 'XX') AS country
    FROM log_register
) USING (uid, env_code, game_id)
WHERE created_dt IS NOT NULL
GROUP BY ALL
