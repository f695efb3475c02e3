SELECT week_end, account_id,
       count(*) AS total,
       count(*) FILTER (tier = 'QBO Sub') AS paid,
       count(*) FILTER (tier = 'QBO Free') AS free,
       count(*) FILTER (tier = 'QBO Trial') AS trial
FROM connections
WHERE active = 1 AND week_end IS NOT NULL AND account_id IS NOT NULL
  AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
GROUP BY ALL
HAVING count(DISTINCT tier) > 1
