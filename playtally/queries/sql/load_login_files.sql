-- The good staged login lines, typed.
WITH fields AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(raw_line, '|')] AS f
    FROM login_unload
),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN f[1] IS NULL THEN 'missing_id'
        WHEN len([n FOR n IN [f[1], f[2], f[6]] IF n IS NOT NULL AND (
            NOT regexp_full_match(n, '-?[0-9]+') OR TRY_CAST(n AS BIGINT) IS NULL)]) > 0
            THEN 'bad_number'
        WHEN f[7] IS NOT NULL AND (
            NOT regexp_full_match(f[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            OR coalesce(year(TRY_CAST(f[7] AS TIMESTAMP)), 0) < 1)
            THEN 'bad_time'
    END AS reason
    FROM fields
)
SELECT f[1]::BIGINT AS id, f[2]::BIGINT AS item_id, f[3] AS env_code, f[4] AS game_id,
       f[5] AS os_code, f[6]::BIGINT AS uid, f[7]::TIMESTAMP AS created_dt,
       created_dt::DATE AS login_date
FROM judged
WHERE reason IS NULL
