-- Each game's busiest hour of every day.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
hours AS (
    SELECT env_code, game_id, day, hour(created_dt)::INT AS hour, count(DISTINCT uid) AS users
    FROM logins
    GROUP BY ALL
),
days AS (
    SELECT env_code, game_id, day, count(DISTINCT uid) AS daily_users,
           count(DISTINCT hour(created_dt))::INT AS active_hours
    FROM logins
    GROUP BY ALL
)
SELECT env_code, game_id, day AS login_date, daily_users, hour AS peak_hour, users AS peak_users,
       active_hours
FROM hours JOIN days USING (env_code, game_id, day)
QUALIFY row_number() OVER (PARTITION BY env_code, game_id, day ORDER BY users DESC, hour) = 1
