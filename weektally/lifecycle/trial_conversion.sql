WITH dated AS (
    SELECT * FROM connections
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
), trials AS (
    SELECT account_id, app_id, min(week_end) AS started
    FROM dated
    WHERE active = 1 AND tier = 'QBO Trial'
    GROUP BY ALL
    HAVING started <= (SELECT max(week_end) FROM connections) - 56
), waits AS (
    SELECT account_id, app_id,
           min(week_end - started) FILTER (
               active = 1 AND tier = 'QBO Sub' AND week_end - started BETWEEN 1 AND 56
           ) AS wait
    FROM trials JOIN dated USING (account_id, app_id)
    GROUP BY ALL
)
SELECT app_id,
       count(*) AS n_trials,
       count(wait) AS n_converted,
       count(wait) / count(*) AS conversion_rate,
       avg(wait) AS mean_wait_days
FROM waits
GROUP BY app_id
