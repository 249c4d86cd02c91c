-- Why logins fall under the unknown country.
WITH known AS (
    SELECT *, (
        SELECT list(r.country_code) FROM log_register r
        WHERE r.uid = l.uid AND r.env_code = l.env_code AND r.game_id = l.game_id
    ) AS codes, EXISTS (
        SELECT 1 FROM log_register r WHERE r.uid = l.uid AND r.game_id = l.game_id
    ) AS in_game
    FROM log_login l
    WHERE created_dt IS NOT NULL
)
SELECT env_code, game_id, date_trunc('month', created_dt)::DATE AS month_start,
       CASE WHEN uid IS NULL OR env_code IS NULL OR game_id IS NULL THEN 'null_key'
            WHEN list_count(codes) < len(codes) THEN 'null_country'
            WHEN list_contains(codes, 'XX') THEN 'stored_xx'
            WHEN codes IS NULL AND in_game THEN 'other_env'
            WHEN codes IS NULL THEN 'unregistered' END AS cause,
       count(*) AS login_rows, count(DISTINCT uid) AS login_count
FROM known
WHERE cause IS NOT NULL
GROUP BY ALL
