-- Each player's registrations with the days on which they are retained.
WITH visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
)
SELECT game_id, uid, env_code, created_dt::DATE AS reg_date, count(*) AS registrations, curr_date
FROM log_register JOIN visits USING (game_id, uid)
WHERE reg_date <= curr_date
GROUP BY ALL
