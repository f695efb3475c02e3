SELECT max(week_end) AS latest_week
FROM connections
