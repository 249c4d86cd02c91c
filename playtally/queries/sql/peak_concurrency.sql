-- The most accounts that are online in one minute of each day.
WITH online AS (
    SELECT env_code, game_id, uid,
           date_trunc('minute', created_dt) + to_minutes(unnest(range(30))) AS minute
    FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
      AND created_dt IS NOT NULL
),
minutes AS (
    SELECT env_code, game_id, minute::DATE AS report_date, count(DISTINCT uid) AS peak_users,
           minute AS peak_at
    FROM online
    GROUP BY ALL
)
SELECT *
FROM minutes
QUALIFY row_number() OVER (
    PARTITION BY env_code, game_id, report_date ORDER BY peak_users DESC, peak_at
) = 1
