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
SELECT path,
       strlen(body) AS n_bytes,
       count(DISTINCT attempt_id) AS earlier_attempts,
       max(sent_at) AS last_tried_at
FROM files LEFT JOIN upload_attempts USING (path)
WHERE exported_at IS NOT NULL
GROUP BY path, body
HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
