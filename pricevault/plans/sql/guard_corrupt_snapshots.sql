SELECT path, timezone('UTC', CAST(try_strptime(regexp_extract(regexp_extract(path, '[^/]*$'), '^.*(?:^|[^0-9])([0-9]{8}_[0-9]{6})(?:[^0-9]|$)', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP)) AS observed_at, content AS payload
FROM snapshot_files
WHERE content <> '' AND NOT CASE WHEN json_valid(content) THEN json_type(content::JSON) = 'OBJECT' ELSE false END
