-- The registrations up to and including a day.
SELECT *, created_dt::DATE AS day FROM log_register WHERE day <= DATE '2024-03-15'
