WITH judged AS (
    SELECT active,
           CASE WHEN week_end IS NULL THEN 'no_week'
                WHEN week_end < (SELECT max(week_end) FROM connections) THEN 'older_week'
                WHEN coalesce(tier, '') NOT IN ('QBO Sub', 'QBO Free', 'QBO Trial')
                    THEN 'other_tier'
                WHEN app_id IS NULL THEN 'no_app_id'
                WHEN matches IS NULL THEN 'unknown_app'
                WHEN matches = 1 THEN 'counted_once'
                ELSE 'counted_repeatedly' END AS outcome,
           matches
    FROM connections
    LEFT JOIN (SELECT app_id, count(*) AS matches FROM apps GROUP BY app_id) USING (app_id)
)
SELECT outcome,
       count(*) AS n_rows,
       coalesce(sum(active), 0)::BIGINT AS active_sum,
       coalesce(sum(active * matches) FILTER (outcome LIKE 'counted%'), 0)::BIGINT AS report_sum
FROM judged
GROUP BY outcome
