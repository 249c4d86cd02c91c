-- New accounts by the other game played last before registering.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
starts AS (
    SELECT env_code, game_id, uid, min(created_dt) AS started, min(created_dt)::DATE AS reg_date
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
    GROUP BY ALL
),
origins AS (
    SELECT env_code, game_id AS to_game, (
        SELECT l.game_id FROM logins l
        WHERE l.env_code = s.env_code AND l.uid = s.uid AND l.game_id <> s.game_id
          AND l.created_dt < started AND l.created_dt >= started - INTERVAL 720 HOUR
        ORDER BY l.created_dt DESC, l.game_id
        LIMIT 1
    ) AS from_game
    FROM starts s
)
SELECT *, new_users / sum(new_users) OVER (PARTITION BY env_code, to_game) AS user_share
FROM (SELECT *, count(*) AS new_users FROM origins GROUP BY ALL)
