WITH report AS (
    SELECT app_name, app_code, app_token,
           sum(active)::BIGINT AS total,
           sum(if(tier = 'QBO Sub', active, 0))::BIGINT AS paid,
           sum(if(tier = 'QBO Free', active, 0))::BIGINT AS free,
           sum(if(tier = 'QBO Trial', active, 0))::BIGINT AS trial
    FROM connections JOIN apps USING (app_id)
    WHERE week_end = (SELECT max(week_end) FROM connections)
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
    GROUP BY ALL
)
SELECT nullif(app_name, '') AS app_name,
       nullif(app_code, '') AS app_code,
       nullif(app_token, '') AS app_token,
       total, paid, free, trial
FROM report
