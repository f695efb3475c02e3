WITH weeks AS (
    SELECT week_end,
           count(*) AS n_rows,
           count(*) FILTER (keyed) - count(DISTINCT (account_id, app_id)) FILTER (keyed) AS surplus
    FROM (SELECT *, app_id IS NOT NULL AND account_id IS NOT NULL AS keyed FROM connections)
    GROUP BY week_end
), ready AS (
    SELECT w.week_end
    FROM weeks w LEFT JOIN weeks p ON p.week_end = w.week_end - 7
    WHERE isodow(w.week_end) = 7
      AND 10 * w.surplus <= w.n_rows
      AND coalesce(5 * w.n_rows >= 4 * p.n_rows, true)
)
SELECT week_end, app_name, app_code, app_token,
       sum(active)::BIGINT AS total,
       sum(if(tier = 'QBO Sub', active, 0))::BIGINT AS paid,
       sum(if(tier = 'QBO Free', active, 0))::BIGINT AS free,
       sum(if(tier = 'QBO Trial', active, 0))::BIGINT AS trial
FROM connections JOIN apps USING (app_id)
WHERE week_end = (SELECT max(week_end) FROM ready) AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
GROUP BY ALL
