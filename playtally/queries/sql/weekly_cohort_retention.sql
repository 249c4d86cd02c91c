-- Registration weeks against later active weeks.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
starts AS (
    SELECT env_code, game_id, uid, min(created_dt) AS started, min(created_dt)::DATE AS reg_date
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT *, date_trunc('week', reg_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY env_code, game_id, cohort_week) AS cohort_users
    FROM starts
),
counts AS (
    SELECT env_code, game_id, cohort_week, ((day - cohort_week) // 7)::INT AS week_n, cohort_users,
           count(DISTINCT uid) AS active_users
    FROM members JOIN logins USING (env_code, game_id, uid)
    WHERE day >= cohort_week
    GROUP BY ALL
)
SELECT *, active_users / cohort_users AS ret_rate FROM counts
