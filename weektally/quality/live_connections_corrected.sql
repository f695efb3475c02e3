WITH deciding AS (
    SELECT app_id, active,
           translate(
               trim(tier, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS folded
    FROM connections
    WHERE week_end = (SELECT max(week_end) FROM connections)
      AND app_id IS NOT NULL AND account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, account_id
        ORDER BY loaded_at DESC NULLS LAST, active DESC NULLS LAST, tier DESC NULLS LAST
    ) = 1
), tokens AS (
    SELECT app_id, app_token
    FROM apps
    WHERE app_token <> ''
    QUALIFY row_number() OVER (
        PARTITION BY app_id ORDER BY loaded_at DESC NULLS LAST, app_token DESC
    ) = 1
)
SELECT app_id, app_token,
       count(*) AS total,
       count(*) FILTER (folded = 'qbo sub') AS paid,
       count(*) FILTER (folded = 'qbo free') AS free,
       count(*) FILTER (folded = 'qbo trial') AS trial
FROM deciding LEFT JOIN tokens USING (app_id)
WHERE active = 1 AND folded IN ('qbo sub', 'qbo free', 'qbo trial')
GROUP BY ALL
