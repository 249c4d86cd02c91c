-- Active users of every seven days that end within the season.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
)
SELECT env_code, game_id, country_code, os_code,
       login_end_date - 6 AS login_start_date, login_end_date, count(DISTINCT uid) AS login_count
FROM (SELECT *, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS login_end_date FROM attributed)
WHERE login_end_date <= DATE '2024-03-31'
GROUP BY ALL
