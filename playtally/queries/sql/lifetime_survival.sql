-- Kaplan-Meier curve of account lifetimes.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt < DATE '2024-04-01'
),
accounts AS (
    SELECT env_code, game_id, uid, (max(day) - min(day))::INT AS lifetime_days,
           max(day) < DATE '2024-03-18' AS churned
    FROM logins
    GROUP BY ALL
),
lifetimes AS (
    SELECT env_code, game_id, lifetime_days, at_risk_users,
           count(*) FILTER (churned) AS churned_users,
           count(*) FILTER (NOT churned) AS censored_users
    FROM (SELECT *, count(*) OVER (PARTITION BY env_code, game_id ORDER BY lifetime_days DESC)
                        AS at_risk_users
          FROM accounts)
    GROUP BY ALL
)
SELECT *, product(1 - churned_users / at_risk_users)
              OVER (PARTITION BY env_code, game_id ORDER BY lifetime_days) AS survival
FROM lifetimes
