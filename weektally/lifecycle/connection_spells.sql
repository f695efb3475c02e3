WITH dated AS (
    SELECT * FROM connections
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
), live AS (
    SELECT DISTINCT account_id, app_id, week_end FROM dated WHERE active = 1
), islands AS (
    SELECT *,
           week_end - 7 * (row_number() OVER (
               PARTITION BY account_id, app_id, isodow(week_end) ORDER BY week_end
           ))::INTEGER AS island
    FROM live
)
SELECT account_id, app_id,
       min(week_end) AS first_week,
       max(week_end) AS last_week,
       count(*) AS n_weeks,
       max(week_end) = (SELECT max(week_end) FROM connections) AS ongoing
FROM islands
GROUP BY account_id, app_id, island
