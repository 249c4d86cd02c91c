-- The columns of the registrations that retention needs.
SELECT env_code, game_id, uid, created_dt FROM log_register
