SELECT app_id, app_name, app_code, week_end, tier, active,
       if(tier = 'QBO Sub', active, 0) AS paid,
       if(tier = 'QBO Free', active, 0) AS free,
       if(tier = 'QBO Trial', active, 0) AS trial
FROM connections
WHERE week_end = (SELECT max(week_end) FROM connections)
  AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
