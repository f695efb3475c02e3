WITH parsed AS (
    SELECT timeout_text,
           CASE WHEN regexp_full_match(timeout_text, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
                THEN try_cast(regexp_extract(timeout_text, '[+-]?[0-9]+') AS INTEGER)
           END AS seconds
    FROM export_runs
)
SELECT timeout_text, coalesce(seconds, 0) AS timeout_seconds, count(*) AS n_runs
FROM parsed
GROUP BY ALL
