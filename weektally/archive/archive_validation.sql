WITH files AS (
    SELECT path,
           regexp_replace(body, '^\x{FEFF}', '') AS content,
           regexp_full_match(content || ',', '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*') AS sound,
           regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS lines
    FROM export_files
    WHERE ends_with(path, '.csv')
), records AS (
    SELECT path, place,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files)
), faults AS (
    SELECT path,
           bool_or(len(fields) <> 7) AS ragged,
           bool_or(list_contains(
               [regexp_full_match(field, '(-?[0-9]{1,18})?') FOR field IN fields[4:7]], false
           )) AS bad_count,
           bool_or(counts[4] <> counts[5] + counts[6] + counts[7]) AS bad_total,
           bool_or(fields[4] < previous_total) AS bad_order
    FROM (
        SELECT *,
               [coalesce(try_cast(field AS BIGINT), 0)::HUGEINT FOR field IN fields] AS counts,
               lag(fields[4]) OVER (PARTITION BY path ORDER BY place) AS previous_total
        FROM records
        WHERE place > 1
    )
    GROUP BY path
)
SELECT path,
       CASE WHEN NOT sound THEN 'bad_quoting'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN titles <> ['Application Name', 'Appid', 'Application Token',
                            'Total', 'Qbo Sub', 'Qbo Free', 'Qbo Trial'] THEN 'bad_header'
            WHEN len(lines) = 1 THEN 'no_rows'
            WHEN ragged THEN 'ragged'
            WHEN bad_count THEN 'bad_count'
            WHEN bad_total THEN 'bad_total'
            WHEN bad_order THEN 'bad_order'
            ELSE 'ok'
       END AS status,
       CASE WHEN sound AND len(lines) > 0 THEN len(lines) - 1 END AS n_rows
FROM files
LEFT JOIN (SELECT path, fields AS titles FROM records WHERE place = 1) USING (path)
LEFT JOIN faults USING (path)
