-- New users of one day.
SELECT env_code, game_id, country_code, created_dt::DATE AS register_date,
       count(DISTINCT uid) AS register_count
FROM log_register
WHERE register_date = DATE '2024-03-15'
GROUP BY ALL
