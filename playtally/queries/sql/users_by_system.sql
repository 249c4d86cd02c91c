-- Distinct users per game and operating system.
SELECT env_code, game_id, os_code, count(DISTINCT uid) AS login_count FROM log_login GROUP BY ALL
