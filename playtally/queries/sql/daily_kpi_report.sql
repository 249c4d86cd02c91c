-- Active, new and registered accounts of every game and day.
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
grid AS (
    SELECT *, DATE '2023-11-01' + unnest(range(152))::INT AS day
    FROM (SELECT env_code, game_id FROM logins UNION SELECT env_code, game_id FROM registrations)
),
active AS (
    SELECT env_code, game_id, day, count(DISTINCT uid) AS n FROM logins GROUP BY ALL
),
registered AS (
    SELECT g.*, count(DISTINCT uid) FILTER (r.day = g.day) AS new_users,
           count(DISTINCT uid) FILTER (r.day <= g.day) AS total_registered
    FROM grid g LEFT JOIN registrations r USING (env_code, game_id)
    GROUP BY ALL
)
SELECT env_code, game_id, day AS report_date, coalesce(n, 0) AS active_users, new_users,
       total_registered, active_users / earlier - 1 AS week_change
FROM registered
LEFT JOIN active USING (env_code, game_id, day)
LEFT JOIN (SELECT env_code, game_id, day + 7 AS day, n AS earlier FROM active)
    USING (env_code, game_id, day)
