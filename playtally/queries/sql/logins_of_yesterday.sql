-- The logins of one day.
SELECT *, created_dt::DATE AS day FROM log_login WHERE day = DATE '2024-03-15'
