SELECT account_id, app_id,
       min(week_end) OVER (PARTITION BY account_id, app_id) AS first_week,
       week_end, tier, active
FROM connections
WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, app_id
    ORDER BY week_end DESC, loaded_at DESC NULLS LAST, active DESC NULLS LAST, tier DESC NULLS LAST
) = 1
