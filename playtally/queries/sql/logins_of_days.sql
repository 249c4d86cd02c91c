-- The logins of a list of days.
SELECT *, created_dt::DATE AS day
FROM log_login
WHERE day IN (DATE '2023-12-31', DATE '2024-02-29', DATE '2024-03-15')
