-- The retention rows that the registration changes alter.
WITH last_changes AS (
    SELECT *
    FROM register_changes
    WHERE change_type IN ('I', 'U', 'D') AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM log_register WHERE id NOT IN (SELECT id FROM last_changes)
    UNION ALL
    SELECT id, item_id, env_code, game_id, country_code, uid, created_dt
    FROM last_changes
    WHERE change_type <> 'D'
),
visits AS (
    SELECT DISTINCT game_id, uid, created_dt::DATE AS curr_date FROM log_login
)
SELECT game_id, env_code, created_dt::DATE AS reg_date, curr_date,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT *, true AS is_old FROM log_register UNION ALL SELECT *, false FROM merged)
JOIN visits USING (game_id, uid)
WHERE reg_date <= curr_date
GROUP BY ALL
HAVING old_count <> new_count
