WITH runs AS (
    SELECT out_dir, run_id,
           date_trunc('week', run_at)::DATE + 6 AS week_end,
           EXISTS (
               SELECT 1 FROM upload_attempts a
               WHERE a.run_id = r.run_id AND a.http_status BETWEEN 200 AND 299
           ) AS delivered
    FROM export_runs r
    WHERE out_dir IS NOT NULL
), weeks AS (
    SELECT out_dir,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM runs
    GROUP BY out_dir
)
SELECT out_dir, week_end, count(run_id) AS n_runs
FROM weeks LEFT JOIN runs USING (out_dir, week_end)
GROUP BY ALL
HAVING count(*) FILTER (delivered) = 0
