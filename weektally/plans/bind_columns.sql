SELECT app_id, app_name, app_code, week_end, tier, active
FROM connections
