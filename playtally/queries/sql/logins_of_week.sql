-- The logins of seven days.
SELECT *, created_dt::DATE AS day
FROM log_login
WHERE day BETWEEN DATE '2024-03-09' AND DATE '2024-03-15'
