-- The registration log after its changes.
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
)
SELECT * FROM merged
