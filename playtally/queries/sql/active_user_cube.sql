-- Monthly active users with all subtotals.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month_start, env_code, game_id, country_code, os_code,
       grouping(game_id, country_code, os_code)::INT AS rolled_up,
       count(DISTINCT uid) AS login_count
FROM attributed
GROUP BY month_start, env_code, CUBE (game_id, country_code, os_code)
