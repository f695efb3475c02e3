SELECT week_end, app_id,
       sum(active)::BIGINT AS total,
       sum(if(tier = 'QBO Sub', active, 0))::BIGINT AS paid,
       sum(if(tier = 'QBO Free', active, 0))::BIGINT AS free,
       sum(if(tier = 'QBO Trial', active, 0))::BIGINT AS trial
FROM connections
WHERE tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
GROUP BY ALL
