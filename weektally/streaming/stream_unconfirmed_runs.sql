SELECT r.run_id, run_at, upload_url,
       count(DISTINCT attempt_id) AS n_attempts,
       first(http_status ORDER BY sent_at DESC, attempt_id DESC) AS last_status
FROM export_runs r
LEFT JOIN upload_attempts a
  ON a.run_id = r.run_id AND a.sent_at BETWEEN r.run_at AND r.run_at + INTERVAL 1 HOUR
GROUP BY ALL
HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
