-- The active-user rows that the late logins change.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM (
        SELECT *, true AS is_old FROM log_login
        UNION ALL
        SELECT * EXCLUDE (arrived_at), false FROM login_late
    ) l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
),
windowed AS (
    SELECT *, 'dau' AS metric, day AS login_start_date, day AS login_end_date FROM attributed
    UNION ALL
    SELECT * EXCLUDE (last), 'wau', last - 6, last
    FROM (SELECT *, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS last FROM attributed)
    UNION ALL
    SELECT *, 'mau', date_trunc('month', day)::DATE, last_day(day) FROM attributed
)
SELECT metric, env_code, game_id, country_code, os_code, login_start_date, login_end_date,
       CASE WHEN bool_or(is_old) THEN count(DISTINCT uid) FILTER (is_old) END AS old_count,
       count(DISTINCT uid) AS new_count
FROM windowed
WHERE login_end_date <= DATE '2024-03-31'
GROUP BY ALL
HAVING old_count IS DISTINCT FROM new_count
