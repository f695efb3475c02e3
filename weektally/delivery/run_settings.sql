WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(timeout_text, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
                THEN try_cast(regexp_extract(timeout_text, '[+-]?[0-9]+') AS INTEGER)
           END AS seconds
    FROM export_runs
)
SELECT run_id,
       coalesce(seconds, 0) AS timeout_seconds,
       seconds IS NOT NULL AS timeout_valid,
       concat_ws(',',
           if(regexp_matches(dsn, '[^\t-\r ]'), NULL, 'dsn'),
           if(regexp_matches(out_dir, '[^\t-\r ]'), NULL, 'out_dir'),
           if(regexp_matches(timeout_text, '[^\t-\r ]'), NULL, 'timeout_text'),
           if(regexp_matches(upload_url, '[^\t-\r ]'), NULL, 'upload_url')
       ) AS missing_settings
FROM parsed
