WITH loaded AS (
    SELECT *,
           CASE WHEN loaded_at >= '2024-06-05' THEN 3
                WHEN loaded_at >= '2024-04-03' THEN 2
                ELSE 1 END AS load_no
    FROM connections
    WHERE week_end IS NOT NULL AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
)
SELECT week_end, app_name, app_code,
       sum(active)::BIGINT AS total,
       sum(if(tier = 'QBO Sub', active, 0))::BIGINT AS paid,
       sum(if(tier = 'QBO Free', active, 0))::BIGINT AS free,
       sum(if(tier = 'QBO Trial', active, 0))::BIGINT AS trial,
       min(load_no) AS first_load,
       max(load_no) AS last_load
FROM loaded
GROUP BY ALL
