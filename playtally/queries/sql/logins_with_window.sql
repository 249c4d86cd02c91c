-- The logins of seven days, labelled with the first and the last.
SELECT *, created_dt::DATE AS day,
       DATE '2024-03-09' AS login_start_date, DATE '2024-03-15' AS login_end_date
FROM log_login
WHERE day BETWEEN login_start_date AND login_end_date
