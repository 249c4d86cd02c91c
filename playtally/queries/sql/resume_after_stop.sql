-- Registrations retained on each day of the season's last week.
WITH visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
)
SELECT game_id, env_code, created_dt::DATE AS reg_date, count(*) AS ret_count, curr_date
FROM log_register JOIN visits USING (game_id, uid)
WHERE reg_date <= curr_date AND curr_date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY ALL
