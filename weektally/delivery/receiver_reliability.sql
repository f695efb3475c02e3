WITH runs AS (
    SELECT upload_url, run_at,
           date_trunc('week', run_at)::DATE + 6 AS week_end,
           (SELECT min(sent_at) FROM upload_attempts a WHERE a.run_id = r.run_id) AS tried_at,
           (SELECT min(sent_at) FROM upload_attempts a
            WHERE a.run_id = r.run_id AND http_status BETWEEN 200 AND 299) AS delivered_at
    FROM export_runs r
)
SELECT upload_url, week_end,
       count(*) AS n_runs,
       count(*) FILTER (delivered_at = tried_at) AS n_first_try,
       count(*) FILTER (delivered_at > tried_at) AS n_after_retry,
       count(tried_at) FILTER (delivered_at IS NULL) AS n_failed,
       count(*) FILTER (tried_at IS NULL) AS n_not_sent,
       max((epoch_us(delivered_at) - epoch_us(run_at)) // 1000000) AS max_wait_seconds
FROM runs
GROUP BY ALL
