-- Every login, once per country of its account.
SELECT l.*, coalesce(r.country, 'XX') AS country_code
FROM log_login l
LEFT JOIN (
    SELECT DISTINCT uid, env_code, game_id, coalesce(country_code, 'XX') AS country
    FROM log_register
) r USING (uid, env_code, game_id)
