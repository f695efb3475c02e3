WITH latest AS (
    SELECT * FROM connections WHERE week_end = (SELECT max(week_end) FROM connections)
), written AS (
    SELECT 1 AS run, '22-07-2024-14-05-09' AS stamp, active FROM latest
    UNION ALL
    SELECT 2, '22-07-2024-14-05-09', active FROM latest WHERE tier = 'QBO Sub'
    UNION ALL
    SELECT 3, '01-08-2024-00-30-00', active FROM latest WHERE tier = 'QBO Trial'
)
SELECT 'Appliveconnections-' || stamp || '.csv' AS export_name,
       count(*) AS n_rows,
       coalesce(sum(active), 0)::BIGINT AS active_sum
FROM written
GROUP BY run, stamp
QUALIFY run = max(run) OVER (PARTITION BY stamp)
