WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), last_use AS (
    SELECT app_id, week_end, count(DISTINCT account_id) AS accounts
    FROM counted
    WHERE active = 1
    GROUP BY app_id, week_end
    QUALIFY week_end = max(week_end) OVER (PARTITION BY app_id)
), registered AS (
    SELECT app_id,
           week_end AS last_live_week,
           ((SELECT max(week_end) FROM connections) - week_end)::INTEGER AS days_idle,
           coalesce(accounts, 0) AS last_accounts
    FROM (SELECT DISTINCT app_id FROM apps WHERE app_id IS NOT NULL)
    LEFT JOIN last_use USING (app_id)
)
SELECT * FROM registered WHERE days_idle IS DISTINCT FROM 0
