-- Active accounts of trailing windows.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
)
SELECT env_code, game_id, day + age AS report_date,
       count(DISTINCT uid) FILTER (age < 1) AS users_1d,
       count(DISTINCT uid) FILTER (age < 7) AS users_7d,
       count(DISTINCT uid) FILTER (age < 30) AS users_30d,
       count(DISTINCT uid) FILTER (day + age <= last_day(day)) AS users_mtd
FROM (SELECT *, unnest(range(31))::INT AS age FROM logins)
WHERE report_date <= DATE '2024-03-31'
GROUP BY ALL
HAVING users_30d > 0
