-- Each week's new, retained, returned and churned accounts.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
weeks AS (
    SELECT *, min(week_start) OVER (PARTITION BY env_code, game_id, uid) AS first_week
    FROM (SELECT DISTINCT env_code, game_id, uid, date_trunc('week', day)::DATE AS week_start
          FROM logins)
),
following AS (
    SELECT env_code, game_id, uid, week_start + 7 AS week_start, true AS was_active FROM weeks
)
SELECT env_code, game_id, week_start, count(first_week) AS active_users,
       count(*) FILTER (first_week = week_start) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returned_users,
       count(*) FILTER (first_week IS NULL) AS churned_users
FROM weeks FULL JOIN following USING (env_code, game_id, uid, week_start)
WHERE week_start <= DATE '2024-03-25'
GROUP BY ALL
