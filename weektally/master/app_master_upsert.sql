SELECT app_id, app_token, loaded_at,
       min(CASE WHEN loaded_at >= '2024-04-01' THEN 3
                WHEN loaded_at >= '2024-01-01' THEN 2
                ELSE 1 END) OVER (PARTITION BY app_id) AS first_load
FROM apps
WHERE app_id IS NOT NULL AND app_token <> ''
QUALIFY row_number() OVER (
    PARTITION BY app_id ORDER BY loaded_at DESC NULLS LAST, app_token DESC
) = 1
