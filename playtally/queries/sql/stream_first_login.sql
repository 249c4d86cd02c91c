-- Each registration time with the first login within an hour.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
registrations AS (
    SELECT *, created_dt::DATE AS day
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
matched AS (
    SELECT env_code, game_id, uid, r.created_dt AS registered_at,
           min(l.created_dt) FILTER (
               l.created_dt >= r.created_dt AND l.created_dt < r.created_dt + INTERVAL 1 HOUR
           ) AS first_login_at
    FROM registrations r LEFT JOIN logins l USING (env_code, game_id, uid)
    GROUP BY ALL
)
SELECT *, first_login_at IS NOT NULL AS activated FROM matched
