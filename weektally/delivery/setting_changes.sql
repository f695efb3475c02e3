WITH settings AS (
    SELECT out_dir, run_id, run_at, 'dsn' AS setting, dsn AS value FROM export_runs
    UNION ALL
    SELECT out_dir, run_id, run_at, 'timeout_text', timeout_text FROM export_runs
    UNION ALL
    SELECT out_dir, run_id, run_at, 'upload_url', upload_url FROM export_runs
), neighbours AS (
    SELECT *, lag(run_id) OVER runs AS previous_run_id, lag(value) OVER runs AS previous_value
    FROM settings
    WHERE out_dir IS NOT NULL
    WINDOW runs AS (PARTITION BY out_dir, setting ORDER BY run_at, run_id)
)
SELECT out_dir, run_id, run_at, previous_run_id, setting,
       CASE WHEN regexp_full_match(coalesce(value, ''), '[\t-\r ]*') THEN 'cleared'
            WHEN regexp_full_match(coalesce(previous_value, ''), '[\t-\r ]*') THEN 'filled'
            ELSE 'replaced'
       END AS change
FROM neighbours
WHERE previous_run_id IS NOT NULL
  AND value IS DISTINCT FROM previous_value
  AND regexp_matches(concat(value, previous_value), '[^\t-\r ]')
