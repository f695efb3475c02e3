WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), places AS (
    SELECT week_end, tier,
           (row_number() OVER (
               PARTITION BY week_end, tier ORDER BY sum(active) DESC, app_id
           ))::INTEGER AS place,
           app_id,
           sum(active)::BIGINT AS total
    FROM counted
    GROUP BY week_end, tier, app_id
    HAVING total > 0
)
SELECT t.*, p.place AS previous_place
FROM places t
LEFT JOIN places p ON p.week_end = t.week_end - 7 AND p.tier = t.tier AND p.app_id = t.app_id
WHERE t.place <= 10
