-- Every login, with its time cut to the date.
SELECT * REPLACE (created_dt::DATE AS created_dt) FROM log_login
