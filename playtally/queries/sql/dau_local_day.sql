-- Daily active users by market and local date.
WITH attributed AS (
    SELECT l.*, l.created_dt::DATE AS day, coalesce(r.country_code, 'XX') AS country_code
    FROM log_login l
    LEFT JOIN log_register r USING (uid, env_code, game_id)
    WHERE l.created_dt IS NOT NULL
),
zones AS (
    SELECT country_code, market, z.name AS zone
    FROM countries LEFT JOIN pg_timezone_names() z ON z.name = time_zone
)
SELECT env_code, game_id, market,
       timezone(coalesce(zone, 'UTC'), timezone('UTC', created_dt))::DATE AS local_date,
       count(DISTINCT uid) AS login_count
FROM attributed LEFT JOIN zones USING (country_code)
GROUP BY ALL
