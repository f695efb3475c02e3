WITH files AS (
    SELECT path,
           regexp_extract(path, '(?:^|/)Appliveconnections-([-0-9]{19})\.csv$', 1) AS stamp,
           try_strptime(stamp, '%d-%m-%Y-%H-%M-%S') AS exported_at,
           regexp_replace(body, '^\x{FEFF}', '') AS content,
           regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS lines
    FROM export_files
), records AS (
    SELECT path, exported_at, row_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (
        SELECT path, exported_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
        FROM files
        WHERE strftime(exported_at, '%d-%m-%Y-%H-%M-%S') = stamp
          AND regexp_full_match(content || ',', '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*')
    )
), layouts AS (
    SELECT path,
           [if(strlen(title) = length(title), lower(title), '') FOR title IN fields] AS titles
    FROM records
    WHERE row_no = 0
      AND path IN (SELECT path FROM records GROUP BY path HAVING count(DISTINCT len(fields)) = 1)
), picked AS (
    SELECT path, row_no, exported_at,
           [nullif(fields[list_position(titles, title)], '')
            FOR title IN ['application name', 'appid', 'application token',
                          'total', 'qbo sub', 'qbo free', 'qbo trial']] AS texts
    FROM records JOIN layouts USING (path)
    WHERE row_no > 0 AND list_has_all(
        titles, ['application name', 'appid', 'total', 'qbo sub', 'qbo free', 'qbo trial']
    )
), typed AS (
    SELECT *,
           [coalesce(try_cast(regexp_extract(t, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT), 0)
            FOR t IN texts] AS counts
    FROM picked
)
SELECT path, row_no, exported_at,
       texts[1] AS app_name, texts[2] AS app_code, texts[3] AS app_token,
       counts[4] AS total, counts[5] AS paid, counts[6] AS free, counts[7] AS trial
FROM typed
