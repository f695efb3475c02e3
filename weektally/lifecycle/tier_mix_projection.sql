WITH RECURSIVE dated AS (
    SELECT * FROM connections
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND week_end IS NOT NULL
), states AS (
    SELECT account_id, app_id, week_end,
           min(list_position(['QBO Sub', 'QBO Free', 'QBO Trial'], tier)) AS state
    FROM dated
    WHERE active = 1 AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
    GROUP BY ALL
), rates AS (
    SELECT s.state, n.state AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY s.state) AS rate
    FROM states s
    LEFT JOIN states n
      ON n.account_id = s.account_id AND n.app_id = s.app_id AND n.week_end = s.week_end + 7
    WHERE s.week_end + 7 IN (SELECT week_end FROM dated)
    GROUP BY s.state, n.state
), projected (app_id, weeks_ahead, state, amount) AS (
    SELECT app_id, 0, state, count(*)::DOUBLE
    FROM states
    WHERE week_end = (SELECT max(week_end) FROM dated)
    GROUP BY app_id, state
    UNION ALL
    SELECT app_id, weeks_ahead + 1, if(rate IS NULL, state, next_state),
           sum(amount * coalesce(rate, 1))
    FROM projected LEFT JOIN rates USING (state)
    WHERE weeks_ahead < 12
    GROUP BY ALL
)
SELECT app_id, weeks_ahead,
       sum(if(state = 1, amount, 0)) AS paid,
       sum(if(state = 2, amount, 0)) AS free,
       sum(if(state = 3, amount, 0)) AS trial
FROM projected
WHERE weeks_ahead > 0
GROUP BY ALL
