WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), totals AS (
    SELECT app_id,
           coalesce(sum(active) FILTER (days_ago = 7), 0)::BIGINT AS previous_total,
           coalesce(sum(active) FILTER (days_ago = 0), 0)::BIGINT AS total,
           bool_or(days_ago = 7) AS was_there,
           bool_or(days_ago = 0) AS is_there
    FROM (SELECT *, (SELECT max(week_end) FROM connections) - week_end AS days_ago FROM counted)
    GROUP BY app_id
)
SELECT app_id, previous_total, total,
       total - previous_total AS change,
       change / nullif(previous_total, 0) AS change_ratio,
       CASE WHEN NOT was_there THEN 'new'
            WHEN NOT is_there THEN 'gone'
            WHEN change > 0 THEN 'up'
            WHEN change < 0 THEN 'down'
            ELSE 'same' END AS status
FROM totals
WHERE was_there OR is_there
