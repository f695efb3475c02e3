WITH RECURSIVE marks AS (
    SELECT app_id, 'token' AS kind, nullif(app_token, '') AS mark FROM apps
    UNION
    SELECT app_id, 'code', nullif(app_code, '') FROM connections
), links AS (
    SELECT a.app_id AS here, b.app_id AS there
    FROM marks a JOIN marks b USING (kind, mark)
    WHERE a.app_id <> b.app_id
), reach (app_id, member) AS (
    SELECT app_id, app_id FROM marks WHERE app_id IS NOT NULL
    UNION
    SELECT app_id, there FROM reach JOIN links ON here = member
), totals AS (
    SELECT app_id AS member, sum(active) AS total
    FROM connections
    WHERE week_end = (SELECT max(week_end) FROM connections)
      AND tier IN ('QBO Sub', 'QBO Free', 'QBO Trial')
    GROUP BY app_id
)
SELECT app_id,
       min(member) AS group_id,
       count(*) AS group_size,
       coalesce(sum(total), 0)::BIGINT AS group_total
FROM reach LEFT JOIN totals USING (member)
GROUP BY app_id
