SELECT file_path,
       first(file_path) OVER (PARTITION BY file_text ORDER BY modified_at, file_path) AS original_path,
       count(*) OVER (PARTITION BY file_text) AS copies
FROM deliveries
WHERE ready AND file_text <> ''
QUALIFY file_path <> original_path
