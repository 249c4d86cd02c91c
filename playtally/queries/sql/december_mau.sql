-- Active users of December 2023.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
)
SELECT env_code, game_id, country_code, os_code,
       DATE '2023-12-01' AS login_start_date, DATE '2023-12-31' AS login_end_date,
       count(DISTINCT uid) AS login_count
FROM attributed
WHERE day BETWEEN login_start_date AND login_end_date
GROUP BY ALL
