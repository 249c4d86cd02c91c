-- Active accounts per game of any seven days.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
)
SELECT env_code, game_id, login_end_date - 6 AS login_start_date, login_end_date,
       count(DISTINCT uid) AS login_count
FROM (SELECT *, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS login_end_date FROM logins)
GROUP BY ALL
