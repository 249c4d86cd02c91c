-- Accounts with several registration rows.
SELECT env_code, game_id, uid, count(*) AS register_rows,
       count(DISTINCT (id, item_id, country_code, created_dt)) AS distinct_rows,
       list_sort(list(DISTINCT coalesce(country_code, 'XX'))) AS country_codes,
       min(created_dt) AS first_registered_at, max(created_dt) AS last_registered_at
FROM log_register
WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
