-- Failing rows per log and check.
WITH log_rows AS (
    SELECT 'login' AS log_name, id, item_id, env_code, game_id, os_code AS code, uid, created_dt,
           NOT EXISTS (
               SELECT 1 FROM log_register r
               WHERE r.uid = l.uid AND r.env_code = l.env_code AND r.game_id = l.game_id
           ) AS is_unmatched
    FROM log_login l
    UNION ALL
    SELECT 'register', *,
           country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)
    FROM log_register
),
variants AS (
    SELECT log_name, id, count(*) AS n FROM (SELECT DISTINCT * FROM log_rows) GROUP BY ALL
),
totals AS (
    SELECT log_name, count(id) AS total_rows,
           count(id) FILTER (uid IS NULL) AS null_uid,
           count(id) FILTER (created_dt IS NULL) AS null_time,
           count(id) FILTER (created_dt >= DATE '2024-04-01') AS future_time,
           count(id) FILTER (
               '' IN (coalesce(env_code, ''), coalesce(game_id, ''), coalesce(code, ''))
           ) AS blank_code,
           count(id) - count(DISTINCT (id, item_id, env_code, game_id, code, uid, created_dt))
               FILTER (id IS NOT NULL) AS repeated_row,
           count(id) FILTER (n > 1) AS conflicting_id,
           count(id) FILTER (is_unmatched) AS unmatched
    FROM (VALUES ('login'), ('register')) logs(log_name)
    LEFT JOIN log_rows USING (log_name)
    LEFT JOIN variants USING (log_name, id)
    GROUP BY log_name
)
SELECT log_name, check_name, bad_rows, total_rows
FROM totals UNPIVOT (bad_rows FOR check_name IN (
    null_uid, null_time, future_time, blank_code, repeated_row, conflicting_id, unmatched
))
