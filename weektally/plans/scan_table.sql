SELECT app_id, app_name, app_code, week_end, tier, active, account_id, connected_on, loaded_at
FROM connections
