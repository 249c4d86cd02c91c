-- Registrations retained on one day.
WITH visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
)
SELECT game_id, env_code, created_dt::DATE AS reg_date, count(*) AS ret_count, curr_date
FROM log_register JOIN visits USING (game_id, uid)
WHERE reg_date <= curr_date AND curr_date = DATE '2024-03-15'
GROUP BY ALL
