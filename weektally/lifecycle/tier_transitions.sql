WITH dated AS (
    SELECT * FROM connections
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
), states AS (
    SELECT account_id, app_id, week_end,
           CASE WHEN bool_or(tier = 'QBO Sub') THEN 'paid'
                WHEN bool_or(tier = 'QBO Free') THEN 'free'
                WHEN bool_or(tier = 'QBO Trial') THEN 'trial'
                ELSE 'other' END AS state
    FROM dated
    WHERE active = 1
    GROUP BY ALL
), moves AS (
    SELECT week_end,
           coalesce(earlier.state, 'none') AS from_state,
           coalesce(present.state, 'none') AS to_state,
           count(*) AS n_connections
    FROM (SELECT * REPLACE (week_end + 7 AS week_end) FROM states) earlier
    FULL JOIN states present USING (account_id, app_id, week_end)
    WHERE week_end IN (SELECT week_end FROM dated INTERSECT SELECT week_end + 7 FROM dated)
    GROUP BY ALL
)
SELECT *, n_connections / sum(n_connections) OVER (PARTITION BY week_end, from_state) AS share
FROM moves
