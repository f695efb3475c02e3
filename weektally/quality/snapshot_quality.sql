WITH marked AS (
    SELECT *,
           app_id IS NOT NULL AND account_id IS NOT NULL AS keyed,
           EXISTS (SELECT 1 FROM apps WHERE apps.app_id = c.app_id) AS registered
    FROM connections c
), weeks AS (
    SELECT week_end,
           count(*) AS n_rows,
           count(*) FILTER (NOT keyed) AS null_keys,
           count(*) FILTER (keyed)
               - count(DISTINCT (account_id, app_id)) FILTER (keyed) AS surplus_rows,
           count(*) - count(*) FILTER (tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')) AS other_tiers,
           count(*) - count(*) FILTER (active IN (0, 1)) AS odd_flags,
           count(app_id) FILTER (NOT registered) AS unknown_apps
    FROM marked
    GROUP BY week_end
)
SELECT w.*,
       p.n_rows AS previous_rows,
       coalesce(isodow(w.week_end) = 7, false)
           AND 10 * w.surplus_rows <= w.n_rows
           AND coalesce(5 * w.n_rows >= 4 * p.n_rows, true) AS ready
FROM weeks w LEFT JOIN weeks p ON p.week_end = w.week_end - 7
