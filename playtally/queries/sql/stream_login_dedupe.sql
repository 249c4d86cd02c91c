-- The distinct dated logins.
SELECT DISTINCT *, created_dt::DATE AS login_date FROM log_login WHERE created_dt IS NOT NULL
