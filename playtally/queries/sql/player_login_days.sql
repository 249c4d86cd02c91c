-- The days on which each user of a game logged in.
SELECT DISTINCT game_id, uid, created_dt::DATE AS day
FROM log_login
WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL
