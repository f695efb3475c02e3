WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), delayed AS (
    SELECT *, coalesce(loaded_at::DATE - week_end, 0) AS delay FROM counted
)
SELECT week_end, app_id,
       coalesce(sum(active) FILTER (delay <= 1), 0)::BIGINT AS on_time_total,
       coalesce(sum(active), 0)::BIGINT AS final_total,
       count(*) FILTER (delay > 1) AS late_rows,
       max(delay)::INTEGER AS max_delay_days
FROM delayed
GROUP BY ALL
HAVING late_rows > 0
