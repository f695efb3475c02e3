WITH expected AS (
    SELECT out_dir || '/Appliveconnections-' || strftime(run_at, '%d-%m-%Y-%H-%M-%S.csv') AS path,
           count(*) AS runs
    FROM export_runs
    WHERE out_dir IS NOT NULL
    GROUP BY ALL
), tried AS (
    SELECT path,
           count(DISTINCT attempt_id) AS attempts,
           min(sent_at) FILTER (http_status BETWEEN 200 AND 299) AS delivered_at
    FROM upload_attempts
    GROUP BY path
)
SELECT path,
       coalesce(runs, 0) AS n_runs,
       body IS NOT NULL AS stored,
       coalesce(attempts, 0) AS n_attempts,
       delivered_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN attempts > 0 THEN 'upload_failed'
            WHEN body IS NOT NULL THEN 'not_sent'
            ELSE 'no_file' END AS status
FROM expected FULL JOIN export_files USING (path) FULL JOIN tried USING (path)
