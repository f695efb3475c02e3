WITH reports AS (
    SELECT week_end, app_name, app_code, app_token,
           sum(active)::BIGINT AS total,
           sum(if(tier = 'QBO Sub', active, 0))::BIGINT AS paid,
           sum(if(tier = 'QBO Free', active, 0))::BIGINT AS free,
           sum(if(tier = 'QBO Trial', active, 0))::BIGINT AS trial
    FROM connections JOIN apps USING (app_id)
    WHERE week_end IS NOT NULL AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
    GROUP BY ALL
)
SELECT week_end,
       row_number() OVER (
           PARTITION BY week_end
           ORDER BY total::VARCHAR NULLS FIRST,
                    app_name NULLS FIRST, app_code NULLS FIRST, app_token NULLS FIRST
       ) AS row_no,
       app_name, app_code, app_token, total, paid, free, trial
FROM reports
