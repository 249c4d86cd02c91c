-- Active users of one day.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
)
SELECT env_code, game_id, day AS login_date, country_code, os_code,
       count(DISTINCT uid) AS login_count
FROM attributed
WHERE day = DATE '2024-03-15'
GROUP BY ALL
