WITH weekly AS (
    SELECT app_id, week_end, app_name
    FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL AND app_name IS NOT NULL
    GROUP BY app_id, week_end, app_name
    QUALIFY row_number() OVER (PARTITION BY app_id, week_end ORDER BY count(*) DESC, app_name) = 1
), starts AS (
    SELECT *, count(*) OVER (PARTITION BY app_id ORDER BY week_end DESC) AS weeks_left
    FROM weekly
    QUALIFY app_name IS DISTINCT FROM lag(app_name) OVER (PARTITION BY app_id ORDER BY week_end)
)
SELECT app_id,
       (row_number() OVER in_time)::INTEGER AS version,
       app_name,
       week_end AS valid_from,
       lead(week_end) OVER in_time AS valid_to,
       weeks_left - lead(weeks_left, 1, 0) OVER in_time AS n_weeks
FROM starts
WINDOW in_time AS (PARTITION BY app_id ORDER BY week_end)
