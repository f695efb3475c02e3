WITH dated AS (
    SELECT * FROM connections
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
), live AS (
    SELECT DISTINCT account_id, app_id, week_end FROM dated WHERE active = 1
), counts AS (
    SELECT cohort_week, week_end, count(*) AS n
    FROM (SELECT *, min(week_end) OVER (PARTITION BY account_id, app_id) AS cohort_week FROM live)
    GROUP BY ALL
)
SELECT cohort.cohort_week,
       ((weeks.week_end - cohort.cohort_week) // 7)::INTEGER AS weeks_since,
       cohort.n AS cohort_size,
       coalesce(later.n, 0) AS n_live,
       n_live / cohort.n AS retention
FROM counts cohort
JOIN (SELECT DISTINCT week_end FROM dated) weeks
  ON isodow(weeks.week_end) = isodow(cohort.cohort_week) AND weeks.week_end >= cohort.cohort_week
LEFT JOIN counts later ON later.cohort_week = cohort.cohort_week AND later.week_end = weeks.week_end
WHERE cohort.week_end = cohort.cohort_week
