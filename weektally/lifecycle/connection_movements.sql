WITH dated AS (
    SELECT * FROM connections
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
), live AS (
    SELECT DISTINCT account_id, app_id, week_end FROM dated WHERE active = 1
), present AS (
    SELECT *, week_end = min(week_end) OVER (PARTITION BY account_id, app_id) AS is_first FROM live
), earlier AS (
    SELECT account_id, app_id, week_end + 7 AS week_end, true AS was_live FROM live
)
SELECT week_end, app_id,
       count(*) FILTER (was_live AND is_first IS NOT NULL) AS n_kept,
       count(*) FILTER (was_live IS NULL AND is_first) AS n_new,
       count(*) FILTER (was_live IS NULL AND NOT is_first) AS n_returned,
       count(*) FILTER (is_first IS NULL) AS n_lost
FROM present FULL JOIN earlier USING (account_id, app_id, week_end)
WHERE week_end IN (SELECT week_end FROM dated INTERSECT SELECT week_end + 7 FROM dated)
GROUP BY ALL
