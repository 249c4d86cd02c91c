-- The monthly audience that two games share.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY env_code, month_start, game_id) AS size
    FROM (SELECT DISTINCT env_code, date_trunc('month', day)::DATE AS month_start, game_id, uid
          FROM logins)
),
shared AS (
    SELECT env_code, month_start, a.game_id AS game_a, b.game_id AS game_b, a.size AS users_a,
           b.size AS users_b, count(*) AS shared_users
    FROM audiences a JOIN audiences b USING (env_code, month_start, uid)
    WHERE a.game_id < b.game_id
    GROUP BY ALL
)
SELECT *, shared_users / (users_a + users_b - shared_users) AS jaccard FROM shared
