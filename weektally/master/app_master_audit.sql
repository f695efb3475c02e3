WITH totals AS (
    SELECT app_id, coalesce(sum(active), 0)::BIGINT AS total
    FROM connections
    WHERE week_end = (SELECT max(week_end) FROM connections)
      AND app_id IS NOT NULL AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
    GROUP BY app_id
), entries AS (
    SELECT app_id, total,
           count(apps.app_id) AS master_rows,
           count(DISTINCT nullif(app_token, '')) AS n_tokens
    FROM totals LEFT JOIN apps USING (app_id)
    GROUP BY ALL
), sharing AS (
    SELECT DISTINCT a.app_id, true AS shares
    FROM apps a JOIN apps b ON a.app_token = b.app_token AND a.app_id <> b.app_id
)
SELECT app_id,
       CASE WHEN master_rows = 0 THEN 'missing'
            WHEN n_tokens > 1 THEN 'several_tokens'
            WHEN master_rows > 1 THEN 'repeated'
            WHEN n_tokens = 0 THEN 'no_token'
            WHEN shares THEN 'shared_token' END AS issue,
       master_rows, n_tokens, total,
       total * (master_rows - 1) AS overcount
FROM entries LEFT JOIN sharing USING (app_id)
WHERE issue IS NOT NULL
