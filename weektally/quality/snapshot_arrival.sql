WITH days AS (
    SELECT week_end, (loaded_at::DATE - week_end)::INTEGER AS delay_days, count(*) AS n_rows
    FROM connections
    WHERE week_end IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.*,
       sum(other.n_rows) FILTER (other.delay_days <= d.delay_days) / sum(other.n_rows) AS arrived
FROM days d JOIN days other ON other.week_end = d.week_end
GROUP BY ALL
