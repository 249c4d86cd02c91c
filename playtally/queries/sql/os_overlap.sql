-- Monthly accounts by their combination of systems.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
accounts AS (
    SELECT env_code, game_id, uid, date_trunc('month', day)::DATE AS month_start,
           list_sort(list(DISTINCT os_code)) AS os_codes
    FROM logins
    WHERE os_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, active_users / sum(active_users) OVER (PARTITION BY env_code, game_id, month_start)
              AS user_share
FROM (SELECT * EXCLUDE (uid), count(*) AS active_users FROM accounts GROUP BY ALL)
