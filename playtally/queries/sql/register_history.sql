-- Every version of each registration, with the period in which it held.
WITH counting AS (
    SELECT *
    FROM register_changes
    WHERE change_type IN ('I', 'U', 'D') AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to FROM counting
)
SELECT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from,
       (SELECT min(changed_at) FROM counting WHERE counting.id = log_register.id) AS valid_to
FROM log_register
UNION ALL
SELECT id, item_id, env_code, game_id, country_code, uid, created_dt, change_id, changed_at, valid_to
FROM periods
WHERE change_type <> 'D'
