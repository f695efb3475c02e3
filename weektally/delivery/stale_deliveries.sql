SELECT path, modified_at, max(sent_at) AS delivered_at
FROM export_files JOIN upload_attempts USING (path)
WHERE http_status BETWEEN 200 AND 299
GROUP BY ALL
HAVING modified_at > delivered_at
