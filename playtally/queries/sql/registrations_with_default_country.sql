-- Every registration, a null country being the unknown one.
SELECT * REPLACE (coalesce(country_code, 'XX') AS country_code) FROM log_register
