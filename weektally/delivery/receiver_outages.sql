WITH attempts AS (
    SELECT DISTINCT attempt_id, upload_url, sent_at,
           coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM upload_attempts JOIN export_runs USING (run_id)
    WHERE regexp_matches(upload_url, '[^\t-\r ]')
), stretches AS (
    SELECT *, count_if(ok) OVER (
               PARTITION BY upload_url ORDER BY sent_at DESC, attempt_id DESC
           ) AS successes_to_come
    FROM attempts
)
SELECT upload_url,
       min(sent_at) FILTER (NOT ok) AS first_failure_at,
       max(sent_at) FILTER (NOT ok) AS last_failure_at,
       min(sent_at) FILTER (ok) AS recovered_at,
       count(*) FILTER (NOT ok) AS n_attempts
FROM stretches
GROUP BY upload_url, successes_to_come
HAVING n_attempts >= 5
