WITH rebuilt AS (
    SELECT d.week_end, d.run_at,
           [nullif(app_name, ''), nullif(app_code, ''), nullif(app_token, '')] AS key,
           [sum(coalesce(active, 0)),
            sum(if(tier = 'QBO Sub', coalesce(active, 0), 0)),
            sum(if(tier = 'QBO Free', coalesce(active, 0), 0)),
            sum(if(tier = 'QBO Trial', coalesce(active, 0), 0))]::BIGINT[] AS counts
    FROM (SELECT DISTINCT week_end, run_at FROM delivered_reports) d
    JOIN connections c ON c.week_end = d.week_end AND coalesce(c.loaded_at <= d.run_at, true)
    JOIN apps a ON a.app_id = c.app_id AND coalesce(a.loaded_at <= d.run_at, true)
    WHERE tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
    GROUP BY ALL
), delivered AS (
    SELECT week_end, run_at,
           [nullif(app_name, ''), nullif(app_code, ''), nullif(app_token, '')] AS key,
           [sum(coalesce(total, 0)), sum(coalesce(paid, 0)),
            sum(coalesce(free, 0)), sum(coalesce(trial, 0))]::BIGINT[] AS counts
    FROM delivered_reports
    GROUP BY ALL
)
SELECT coalesce(d.week_end, r.week_end) AS week_end,
       coalesce(d.run_at, r.run_at) AS run_at,
       coalesce(d.key, r.key)[1] AS app_name,
       coalesce(d.key, r.key)[2] AS app_code,
       coalesce(d.key, r.key)[3] AS app_token,
       CASE WHEN d.key IS NULL THEN 'missing'
            WHEN r.key IS NULL THEN 'unexpected'
            ELSE 'wrong_counts'
       END AS issue,
       d.counts[1] AS delivered_total,
       r.counts[1] AS rebuilt_total
FROM delivered d
FULL JOIN rebuilt r
  ON d.week_end = r.week_end AND d.run_at = r.run_at AND d.key IS NOT DISTINCT FROM r.key
WHERE d.counts IS DISTINCT FROM r.counts
