WITH counted AS (
    SELECT * FROM connections
    WHERE app_id IS NOT NULL AND week_end IS NOT NULL
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
), totals AS (
    SELECT app_id, (week_end - (SELECT max(week_end) FROM connections)) / 7 AS x, sum(active) AS y
    FROM counted
    GROUP BY app_id, week_end
), points AS (
    SELECT app_id, unnest(generate_series(-11, 0)) AS x
    FROM (SELECT DISTINCT app_id FROM totals WHERE x >= -11 AND x = floor(x))
), fitted AS (
    SELECT app_id, regr_slope(coalesce(y, 0), x) AS b, regr_intercept(coalesce(y, 0), x) AS a
    FROM points LEFT JOIN totals USING (app_id, x)
    GROUP BY app_id
)
SELECT app_id,
       if(abs(b) <= 1e-9, 0, b) AS slope,
       if(abs(a) <= 1e-9, 0, a) AS level,
       if(a + 4 * b <= 1e-9, 0, a + 4 * b) AS forecast
FROM fitted
