-- Strict and rolling retention of accounts by their first country.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt < DATE '2024-04-01'
),
registrations AS (
    SELECT *, created_dt::DATE AS day
    FROM log_register
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
firsts AS (
    SELECT env_code, game_id, uid, day AS reg_date, coalesce(country_code, 'XX') AS country
    FROM registrations
    QUALIFY row_number() OVER (PARTITION BY env_code, game_id, uid
                               ORDER BY created_dt, id, country_code NULLS LAST) = 1
),
counts AS (
    SELECT env_code, game_id, country AS country_code, day_n, count(DISTINCT uid) AS cohort_users,
           count(DISTINCT uid) FILTER (day = reg_date + day_n) AS retained_users,
           count(DISTINCT uid) FILTER (day >= reg_date + day_n) AS rolling_users
    FROM (SELECT *, unnest([1, 7, 30]) AS day_n FROM firsts)
    LEFT JOIN logins USING (env_code, game_id, uid)
    WHERE reg_date + day_n <= DATE '2024-03-31'
    GROUP BY ALL
)
SELECT *, retained_users / cohort_users AS ret_rate, rolling_users / cohort_users AS rolling_rate
FROM counts
