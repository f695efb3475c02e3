SELECT app_id, app_name, app_code, week_end, tier, active, app_token
FROM connections JOIN apps USING (app_id)
WHERE week_end = (SELECT max(week_end) FROM connections)
  AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
