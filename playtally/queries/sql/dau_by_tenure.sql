-- Each day's active accounts by their age.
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
counts AS (
    SELECT env_code, game_id, day AS login_date,
           CASE WHEN reg_date IS NULL OR reg_date > day THEN 'unregistered'
                WHEN day = reg_date THEN 'new'
                WHEN day - reg_date <= 6 THEN 'days_1_6'
                WHEN day - reg_date <= 29 THEN 'days_7_29'
                ELSE 'days_30_plus' END AS tenure,
           count(DISTINCT uid) AS active_users
    FROM logins LEFT JOIN starts USING (env_code, game_id, uid)
    GROUP BY ALL
)
SELECT *, active_users / sum(active_users) OVER (PARTITION BY env_code, game_id, login_date)
              AS user_share
FROM counts
