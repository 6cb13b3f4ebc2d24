WITH p AS (
    SELECT path, landed_at, split_part(path, '/', 1) AS store,
           CASE WHEN strpos(path, '/') > 0 THEN substr(path, strpos(path, '/') + 1) ELSE path END AS file_key,
           regexp_extract(regexp_extract(path, '[^/]*$'), '^.*(?:^|[^0-9])([0-9]{8}_[0-9]{6})(?:[^0-9]|$)', 1) AS stamp
    FROM snapshot_files
), t AS (
    SELECT *, CAST(try_strptime(stamp, '%Y%m%d_%H%M%S') AS TIMESTAMP) AS ts FROM p
)
SELECT path, store, file_key, timezone('UTC', ts) AS observed_at, CAST(ts AS DATE) AS capture_date, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(timezone('UTC', ts))) / 1000000) AS BIGINT) AS lag_seconds
FROM t
