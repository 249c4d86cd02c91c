-- Daily active users under the country known at each login.
WITH attributed AS (
    SELECT *, (
        SELECT r.country_code FROM log_register r
        WHERE r.uid = l.uid AND r.env_code = l.env_code AND r.game_id = l.game_id
          AND r.created_dt <= l.created_dt
        ORDER BY r.created_dt DESC, r.id DESC, r.country_code DESC NULLS LAST
        LIMIT 1
    ) AS country
    FROM log_login l
    WHERE created_dt IS NOT NULL
)
SELECT env_code, game_id, created_dt::DATE AS login_date, coalesce(country, 'XX') AS country_code,
       os_code, count(DISTINCT uid) AS login_count
FROM attributed
GROUP BY ALL
