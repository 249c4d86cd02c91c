-- Each account's sessions, numbered.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
times AS (
    SELECT *, lag(created_dt) OVER (PARTITION BY env_code, game_id, uid ORDER BY created_dt) AS prior
    FROM (SELECT DISTINCT env_code, game_id, uid, created_dt FROM logins)
),
numbered AS (
    SELECT *, count(*) FILTER (prior IS NULL OR created_dt > prior + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY env_code, game_id, uid ORDER BY created_dt) AS session_no
    FROM times
)
SELECT env_code, game_id, uid, session_no, min(created_dt) AS started_at,
       max(created_dt) AS ended_at, count(*) AS login_times
FROM numbered
GROUP BY env_code, game_id, uid, session_no
