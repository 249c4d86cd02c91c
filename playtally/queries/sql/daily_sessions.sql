-- The sessions that began on each day.
WITH times AS (
    SELECT DISTINCT env_code, game_id, uid, created_dt
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
gaps AS (
    SELECT *, created_dt - lag(created_dt) OVER (
        PARTITION BY env_code, game_id, uid ORDER BY created_dt
    ) AS gap
    FROM times
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY env_code, game_id, uid ORDER BY created_dt
    ) AS session_no
    FROM gaps
),
visits AS (
    SELECT env_code, game_id, uid, min(created_dt)::DATE AS report_date,
           nullif(epoch_us(max(created_dt)) - epoch_us(min(created_dt)), 0) / 1e6 AS seconds
    FROM numbered
    GROUP BY env_code, game_id, uid, session_no
)
SELECT env_code, game_id, report_date, count(DISTINCT uid) AS users, count(*) AS sessions,
       count(seconds) AS reconnected_sessions, avg(seconds) AS mean_seconds,
       sessions / users AS sessions_per_user
FROM visits
GROUP BY env_code, game_id, report_date
