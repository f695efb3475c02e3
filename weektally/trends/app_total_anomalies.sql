WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), totals AS (
    SELECT app_id, week_end AS day, sum(active) AS amount FROM counted GROUP BY ALL
), spans AS (
    SELECT week_end, week_end - unnest([0, 7, 14, 21, 28, 35]) AS day
    FROM (SELECT DISTINCT week_end FROM connections)
), tested AS (
    SELECT * FROM spans
    WHERE day IN (SELECT week_end FROM connections)
    QUALIFY count(*) OVER (PARTITION BY week_end) = 6
), compared AS (
    SELECT app_id, week_end,
           max(coalesce(amount, 0)) FILTER (day = week_end)::BIGINT AS total,
           median(coalesce(amount, 0)) FILTER (day < week_end)::BIGINT AS baseline
    FROM (SELECT DISTINCT app_id, week_end FROM totals JOIN tested USING (day))
    JOIN tested USING (week_end)
    LEFT JOIN totals USING (app_id, day)
    GROUP BY ALL
)
SELECT *, if(total > baseline, 'up', 'down') AS direction
FROM compared
WHERE abs(total - baseline) >= 10 AND 2 * abs(total - baseline) > baseline
