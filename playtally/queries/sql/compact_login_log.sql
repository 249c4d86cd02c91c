-- The login log and the late logins that it lacked: compaction changes no row.
SELECT *, CAST(created_dt AS DATE) AS login_date
FROM (
    SELECT * FROM log_login
    UNION ALL
    (SELECT * EXCLUDE (arrived_at) FROM login_late EXCEPT SELECT * FROM log_login)
)
