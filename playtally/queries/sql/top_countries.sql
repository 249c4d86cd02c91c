-- Each game's five leading countries of every month.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
),
users AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start,
           count(DISTINCT uid) OVER (PARTITION BY env_code, game_id, month_start) AS audience
    FROM attributed
    WHERE uid IS NOT NULL
),
counts AS (
    SELECT env_code, game_id, month_start, country_code, audience,
           count(DISTINCT uid) AS login_count
    FROM users
    GROUP BY ALL
)
SELECT env_code, game_id, month_start,
       row_number() OVER (PARTITION BY env_code, game_id, month_start
                          ORDER BY login_count DESC, country_code)::INT AS place,
       country_code, login_count, login_count / audience AS user_share
FROM counts
QUALIFY place <= 5
