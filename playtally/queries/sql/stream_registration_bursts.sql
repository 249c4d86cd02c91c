-- Hours with far more sign-ups than the 24 before.
WITH registrations AS (
    SELECT *, created_dt::DATE AS day
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
hours AS (
    SELECT env_code, game_id, date_trunc('hour', created_dt) AS hour_start,
           count(DISTINCT uid) AS new_users
    FROM registrations
    GROUP BY ALL
)
SELECT *, coalesce(sum(new_users) OVER (
              PARTITION BY env_code, game_id ORDER BY hour_start
              RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
          ), 0)::BIGINT AS prior_users
FROM hours
QUALIFY new_users >= 5 AND 2 * new_users >= prior_users
