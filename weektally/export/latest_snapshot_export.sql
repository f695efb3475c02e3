SELECT app_id, nullif(app_name, '') AS app_name, nullif(app_code, '') AS app_code,
       week_end, nullif(tier, '') AS tier, active
FROM connections
WHERE week_end = (SELECT max(week_end) FROM connections)
