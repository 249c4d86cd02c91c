-- How many days late each day's logins were loaded.
WITH loaded AS (
    SELECT created_dt::DATE AS login_date,
           max(created_dt::DATE) OVER (
               ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
           ) AS latest
    FROM log_login
    WHERE created_dt < DATE '2024-04-01'
),
counts AS (
    SELECT login_date, greatest(coalesce(latest - login_date, 0), 0)::INT AS days_late,
           count(*) AS login_rows
    FROM loaded
    GROUP BY ALL
)
SELECT *, sum(login_rows) OVER (PARTITION BY login_date ORDER BY days_late)
              / sum(login_rows) OVER (PARTITION BY login_date) AS complete_share
FROM counts
