WITH files AS (
    SELECT *,
           regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
           regexp_extract(path, '[^/]*$') AS name,
           CASE WHEN regexp_full_match(name, 'Appliveconnections-\d\d-\d\d-\d{4}(-[0-5]\d){3}\.csv')
                 AND name NOT LIKE '%-0000-%'
                THEN try_strptime(name, 'Appliveconnections-%d-%m-%Y-%H-%M-%S.csv')
           END AS exported_at
    FROM export_files
)
SELECT path, name,
       strlen(body) AS n_bytes,
       body <> '' AS ok,
       if(ok, sha256(body), NULL) AS sha256,
       if(ok, 'stored', 'refused: only 0 bytes') AS response
FROM files
WHERE exported_at IS NOT NULL
