SELECT app_name, app_code, app_token, sum(active)::BIGINT AS total
FROM connections JOIN apps USING (app_id)
WHERE week_end = (SELECT max(week_end) FROM connections)
  AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
GROUP BY ALL
