-- Every registration.
SELECT id, item_id, env_code, game_id, country_code, uid, created_dt FROM log_register
