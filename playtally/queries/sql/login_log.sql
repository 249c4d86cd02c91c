-- Every login.
SELECT id, item_id, env_code, game_id, os_code, uid, created_dt FROM log_login
