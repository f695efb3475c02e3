WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), totals AS (
    SELECT week_end, app_id, coalesce(sum(active), 0)::BIGINT AS total FROM counted GROUP BY ALL
)
SELECT week_end, t.app_id, app_token, a.app_id IS NOT NULL AS registered, total
FROM totals t
LEFT JOIN apps a ON a.app_id = t.app_id AND coalesce(a.loaded_at::DATE <= week_end + 1, true)
QUALIFY row_number() OVER (
    PARTITION BY week_end, t.app_id ORDER BY loaded_at DESC NULLS LAST, app_token DESC NULLS LAST
) = 1
