-- The time played from each day's logins until the logouts that directly follow them.
WITH events AS (
    SELECT env_code, game_id, uid, created_dt, true AS is_login FROM log_login
    UNION ALL
    SELECT env_code, game_id, uid, created_dt, false FROM log_logout
), instants AS (
    SELECT env_code, game_id, uid, created_dt,
           bool_or(is_login) AS has_login, bool_or(NOT is_login) AS has_logout
    FROM events
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL
    GROUP BY ALL
), stays AS (
    SELECT *, IF(lead(has_logout) OVER later, epoch(lead(created_dt) OVER later - created_dt), NULL) AS stay
    FROM instants
    WINDOW later AS (PARTITION BY env_code, game_id, uid ORDER BY created_dt)
)
SELECT env_code, game_id, created_dt::DATE AS report_date, count(*) AS logins,
       count(*) FILTER (stay <= 36 * 3600) / count(*) AS closed_share,
       coalesce(sum(stay) FILTER (stay <= 36 * 3600), 0) AS played_seconds,
       avg(stay) FILTER (stay <= 36 * 3600) AS mean_seconds
FROM stays
WHERE has_login
GROUP BY ALL
