-- Each day of the log after the late logins are merged in.
WITH merged AS (
    SELECT *, false AS is_inserted FROM log_login
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (arrived_at) FROM login_late EXCEPT FROM log_login)
)
SELECT created_dt::DATE AS login_date,
       count(*) FILTER (NOT is_inserted) AS rows_before,
       count(*) FILTER (is_inserted) AS rows_inserted,
       count(*) AS rows_after, count(DISTINCT uid) AS users_after
FROM merged
GROUP BY ALL
