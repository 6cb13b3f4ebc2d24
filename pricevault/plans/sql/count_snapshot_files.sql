WITH c AS (
    SELECT content, CASE WHEN json_valid(content) THEN json_type(content::JSON) = 'OBJECT' ELSE false END AS readable
    FROM snapshot_files WHERE content <> ''
)
SELECT count(*) AS row_count, count(*) FILTER (WHERE readable) AS readable, count(*) FILTER (WHERE NOT readable) AS corrupt FROM c
