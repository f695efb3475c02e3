WITH reported AS (
    SELECT week_end, app_id, account_id, active, unnest([tier, 'all']) AS tier
    FROM connections
    WHERE week_end IS NOT NULL AND connections.tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), totals AS (
    SELECT week_end, tier,
           coalesce(sum(active), 0)::BIGINT AS total,
           count(DISTINCT app_id) FILTER (active = 1) AS n_apps,
           count(DISTINCT account_id) FILTER (active = 1) AS n_accounts
    FROM reported
    GROUP BY ALL
)
SELECT t.*, t.total / nullif(whole.total, 0) AS share
FROM totals t JOIN totals whole ON whole.week_end = t.week_end AND whole.tier = 'all'
