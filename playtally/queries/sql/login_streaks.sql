-- Each account's runs of consecutive login days.
WITH logins AS (
    SELECT *, created_dt::DATE AS day
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt < DATE '2024-04-01'
),
streaks AS (
    SELECT env_code, game_id, uid, min(day) AS first_day, max(day) AS final_day,
           count(DISTINCT day)::INT AS days
    FROM (SELECT *, day - dense_rank() OVER (PARTITION BY env_code, game_id, uid ORDER BY day)::INT
                        AS streak
          FROM logins)
    GROUP BY env_code, game_id, uid, streak
)
SELECT env_code, game_id, uid, count(*)::INT AS streak_count, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       coalesce(max(days) FILTER (final_day = DATE '2024-03-31'), 0) AS current_days
FROM streaks
GROUP BY ALL
