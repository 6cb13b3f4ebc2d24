WITH p AS (
    SELECT split_part(path, '/', 1) AS store, substr(path, strpos(path, '/') + 1) AS file_key, size_bytes, content
    FROM snapshot_files
), b AS (SELECT * FROM p WHERE store = 'bronze'), m AS (SELECT * FROM p WHERE store = 'raw_data')
SELECT coalesce(b.file_key, m.file_key) AS file_key,
       CASE WHEN m.file_key IS NULL THEN 'bronze_only' WHEN b.file_key IS NULL THEN 'mirror_only' ELSE 'content_differs' END AS status,
       b.size_bytes AS bronze_bytes, m.size_bytes AS mirror_bytes
FROM b FULL OUTER JOIN m ON b.file_key = m.file_key
WHERE b.file_key IS NULL OR m.file_key IS NULL OR b.content <> m.content
