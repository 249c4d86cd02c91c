-- Each game's months after the logins older than 90 days have been archived.
WITH days AS (
    SELECT env_code, game_id, os_code, uid, created_dt::DATE AS day, count(*) AS logins,
           coalesce(created_dt::DATE < DATE '2024-04-01' - 90, false) AS is_expired
    FROM log_login
    GROUP BY ALL
)
SELECT env_code, game_id, date_trunc('month', day)::DATE AS month_start,
       sum(IF(is_expired, 0, logins))::BIGINT AS kept_rows,
       count(*) FILTER (is_expired) AS archive_rows,
       sum(IF(is_expired, logins, 0))::BIGINT AS expired_rows,
       count(DISTINCT uid) AS login_count
FROM days
GROUP BY ALL
