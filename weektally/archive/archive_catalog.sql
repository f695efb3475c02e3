WITH files AS (
    SELECT *,
           regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
           regexp_extract(path, '[^/]*$') AS name,
           CASE WHEN regexp_full_match(name, 'Appliveconnections-\d\d-\d\d-\d{4}(-[0-5]\d){3}\.csv')
                 AND name NOT LIKE '%-0000-%'
                THEN try_strptime(name, 'Appliveconnections-%d-%m-%Y-%H-%M-%S.csv')
           END AS exported_at
    FROM export_files
), exports AS (
    SELECT path,
           row_number() OVER newest_first AS recency,
           body IS NOT DISTINCT FROM lead(body) OVER newest_first AS unchanged
    FROM files
    WHERE exported_at IS NOT NULL
    WINDOW newest_first AS (PARTITION BY folder ORDER BY exported_at DESC, path)
)
SELECT path, folder, strlen(body) AS n_bytes, exported_at, recency, unchanged
FROM files LEFT JOIN exports USING (path)
