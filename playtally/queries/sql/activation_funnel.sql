-- New accounts from registration to first login, return and habit.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
starts AS (
    SELECT env_code, game_id, uid, min(created_dt) AS started, min(created_dt)::DATE AS reg_date
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
    GROUP BY ALL
),
accounts AS (
    SELECT env_code, game_id, uid, reg_date,
           min(epoch_us(created_dt) - epoch_us(started))
               FILTER (created_dt >= started AND created_dt < started + INTERVAL 24 HOUR) AS wait,
           count(DISTINCT day) FILTER (day - reg_date BETWEEN 1 AND 7) AS days
    FROM starts LEFT JOIN logins USING (env_code, game_id, uid)
    GROUP BY ALL
)
SELECT env_code, game_id, reg_date, count(*) AS registered_users, count(wait) AS activated_users,
       count(wait) FILTER (days >= 1) AS returned_users,
       count(wait) FILTER (days >= 3) AS regular_users,
       median(wait / 1e6) AS median_wait_seconds
FROM accounts
GROUP BY ALL
