-- Deliveries within and past a grace period of three days.
SELECT env_code, game_id, created_dt::DATE AS login_date,
       count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (NOT accepted) AS too_late_rows,
       count(DISTINCT uid) FILTER (accepted) AS login_count,
       count(DISTINCT uid) - count(DISTINCT uid) FILTER (accepted) AS missed_users
FROM (SELECT *, arrived_at::DATE - created_dt::DATE <= 3 AS accepted FROM login_late)
WHERE created_dt IS NOT NULL
GROUP BY ALL
