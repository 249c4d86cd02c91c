-- When and on which system each account was last seen.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
)
SELECT env_code, game_id, uid, min(created_dt) AS first_login_at, max(created_dt) AS last_login_at,
       count(DISTINCT day) AS active_days,
       first(os_code ORDER BY created_dt DESC, id DESC, os_code DESC NULLS LAST) AS last_os
FROM logins
GROUP BY ALL
