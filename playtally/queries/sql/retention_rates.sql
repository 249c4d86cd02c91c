-- Retention rates of each cohort on six day numbers.
WITH visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
),
due AS (
    SELECT *, reg_date + day_n AS curr_date
    FROM (SELECT *, created_dt::DATE AS reg_date, unnest([0, 1, 3, 7, 14, 30]) AS day_n
          FROM log_register)
    WHERE game_id IS NOT NULL AND uid IS NOT NULL AND curr_date <= DATE '2024-03-31'
)
SELECT game_id, env_code, reg_date, day_n, count(*) AS cohort_size, count(v.uid) AS ret_count,
       count(v.uid) / count(*) AS ret_rate
FROM due LEFT JOIN visits v USING (game_id, uid, curr_date)
GROUP BY ALL
