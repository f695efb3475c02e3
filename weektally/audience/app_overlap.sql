WITH members AS (
    SELECT account_id, app_id, count(*) OVER (PARTITION BY app_id) AS n_accounts
    FROM connections
    WHERE week_end = (SELECT max(week_end) FROM connections)
      AND active = 1 AND account_id IS NOT NULL AND app_id IS NOT NULL
    GROUP BY account_id, app_id
)
SELECT a.app_id, b.app_id AS other_app_id,
       count(*) AS n_shared,
       count(*) / (a.n_accounts + b.n_accounts - count(*)) AS jaccard
FROM members a JOIN members b ON a.account_id = b.account_id AND a.app_id < b.app_id
GROUP BY a.app_id, b.app_id, a.n_accounts, b.n_accounts
HAVING n_shared >= 2
