-- New users of every day.
SELECT env_code, game_id, country_code, created_dt::DATE AS register_date,
       count(DISTINCT uid) AS register_count
FROM log_register
WHERE register_date IS NOT NULL
GROUP BY ALL
