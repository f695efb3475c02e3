WITH latest AS (
    SELECT [nullif(app_name, ''), nullif(app_code, ''), nullif(app_token, '')] AS key,
           sum(active)::BIGINT AS total,
           sum(if(tier = 'QBO Sub', active, 0))::BIGINT AS paid,
           sum(if(tier = 'QBO Free', active, 0))::BIGINT AS free,
           sum(if(tier = 'QBO Trial', active, 0))::BIGINT AS trial
    FROM connections JOIN apps USING (app_id)
    WHERE tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
      AND week_end = (SELECT max(week_end) FROM connections)
    GROUP BY app_name, app_code, app_token
), held AS (
    SELECT [nullif(app_name, ''), nullif(app_code, ''), nullif(app_token, '')] AS key,
           total, paid, free, trial
    FROM delivered_reports
    QUALIFY rank() OVER (ORDER BY run_at DESC, week_end DESC) = 1
), differing AS (
    SELECT key FROM (FROM latest EXCEPT ALL FROM held)
    UNION
    SELECT key FROM (FROM held EXCEPT ALL FROM latest)
)
SELECT d.key[1] AS app_name, d.key[2] AS app_code, d.key[3] AS app_token, total, paid, free, trial,
       CASE WHEN latest.key IS NULL THEN 'removed'
            WHEN EXISTS (FROM held WHERE held.key IS NOT DISTINCT FROM d.key) THEN 'changed'
            ELSE 'added'
       END AS change
FROM differing d LEFT JOIN latest ON latest.key IS NOT DISTINCT FROM d.key
