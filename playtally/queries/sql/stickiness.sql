-- Daily over monthly active accounts, and accounts by their number of days.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
accounts AS (
    SELECT env_code, game_id, uid, date_trunc('month', day)::DATE AS month_start,
           count(DISTINCT day) AS days
    FROM logins
    GROUP BY ALL
),
months AS (
    SELECT env_code, game_id, month_start, day(last_day(month_start)) AS length, list(days) AS days
    FROM accounts
    GROUP BY ALL
)
SELECT env_code, game_id, month_start, len(days) AS monthly_users,
       list_sum(days) / length AS avg_daily_users,
       avg_daily_users / monthly_users AS stickiness,
       [len([d FOR d IN days IF d = k]) FOR k IN range(1, length + 1)] AS users_by_days
FROM months
