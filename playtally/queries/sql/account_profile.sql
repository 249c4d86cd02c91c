-- One row per account with its history.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt < DATE '2024-04-01'
),
starts AS (
    SELECT env_code, game_id, uid, min(created_dt) AS started, min(created_dt)::DATE AS reg_date
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
    GROUP BY ALL
),
history AS (
    SELECT env_code, game_id, uid, min(created_dt) AS first_login_at,
           max(created_dt) AS last_login_at, count(DISTINCT created_dt) AS times,
           count(DISTINCT day) AS days, (DATE '2024-03-31' - max(day))::INT AS idle_days
    FROM logins
    GROUP BY ALL
),
systems AS (
    SELECT env_code, game_id, uid, first(os_code ORDER BY days DESC, os_code) AS main_os
    FROM (SELECT env_code, game_id, uid, os_code, count(DISTINCT day) AS days
          FROM logins WHERE os_code IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT env_code, game_id, uid, started AS registered_at, first_login_at, last_login_at,
       coalesce(times, 0) AS login_times, coalesce(days, 0) AS active_days, idle_days, main_os
FROM history
LEFT JOIN systems USING (env_code, game_id, uid)
FULL JOIN (FROM starts WHERE started < DATE '2024-04-01') USING (env_code, game_id, uid)
