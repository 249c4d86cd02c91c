-- What erasing the users who asked for it does to each day of both logs.
WITH log_rows AS (
    SELECT 'login' AS log_name, created_dt, uid FROM log_login
    UNION ALL
    SELECT 'register', created_dt, uid FROM log_register
), marked AS (
    SELECT *, coalesce(uid IN (SELECT uid FROM erasure_requests), false) AS goes FROM log_rows
)
SELECT log_name, created_dt::DATE AS log_date, count(*) AS rows_before,
       count(*) FILTER (goes) AS rows_erased, count(*) FILTER (NOT goes) AS rows_after,
       count(DISTINCT uid) FILTER (goes) AS users_erased,
       count(DISTINCT uid) FILTER (NOT goes) AS users_after,
       bool_or(goes) AS rewritten
FROM marked
GROUP BY ALL
