WITH checked AS (
    SELECT *,
           CASE WHEN week_end IS NULL OR app_id IS NULL OR account_id IS NULL THEN 'null_key'
                WHEN active IS NULL OR active NOT IN (0, 1) THEN 'bad_flag'
                WHEN tier IS NULL OR trim(tier, ' ') = '' THEN 'no_tier' END AS fault
    FROM connections
), ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY week_end, app_id, account_id, fault
               ORDER BY loaded_at DESC NULLS LAST, active DESC
           ) AS place
    FROM checked
)
SELECT week_end,
       coalesce(fault, if(place = 1, 'kept', 'superseded')) AS outcome,
       count(*) AS n_rows,
       coalesce(sum(active), 0)::BIGINT AS active_sum
FROM ranked
GROUP BY ALL
