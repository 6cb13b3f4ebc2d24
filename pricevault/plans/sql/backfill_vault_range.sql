WITH f AS (
    SELECT path, landed_at, content, split_part(path, '/', 1) AS store,
           substr(path, strpos(path, '/') + 1) AS file_key
    FROM snapshot_files
), pref AS (
    SELECT * FROM f WHERE store = 'bronze'
    UNION ALL
    SELECT * FROM f m WHERE store = 'raw_data'
      AND NOT EXISTS (SELECT 1 FROM f b WHERE b.store = 'bronze' AND b.file_key = m.file_key)
), doc AS (
    SELECT *, timezone('UTC', CAST(try_strptime(regexp_extract(regexp_extract(path, '[^/]*$'), '^.*(?:^|[^0-9])([0-9]{8}_[0-9]{6})(?:[^0-9]|$)', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP)) AS observed_at,
           CASE WHEN content = '' THEN 'zero'
                WHEN json_valid(content) AND json_type(content::JSON) = 'OBJECT'
                THEN CASE WHEN json_keys(content::JSON) = [] THEN 'empty' ELSE 'object' END
                ELSE 'malformed' END AS kind
    FROM pref
), ent AS (
    SELECT file_key, observed_at, landed_at, e.key AS raw, lower(e.key) AS symbol, e.value AS v
    FROM (SELECT *, unnest(map_entries(json_transform(content, '"MAP(VARCHAR, JSON)"'))) AS e FROM doc WHERE kind = 'object')
), px AS (
    SELECT *, CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN NULL ELSE json_extract(v, '$.usd') END AS usd FROM ent
), pr AS (
    SELECT *, CASE WHEN json_type(usd) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(usd AS DOUBLE)
                   WHEN json_type(usd) = 'VARCHAR' THEN TRY_CAST(json_extract_string(usd, '$') AS DOUBLE) END AS p
    FROM px
), rs AS (
    SELECT *, CASE WHEN usd IS NULL OR json_type(usd) = 'NULL' THEN 'missing_price'
                   WHEN p IS NULL OR isnan(p) OR isinf(p) OR p < 0 THEN 'bad_price' END AS reason
    FROM pr
), v AS (
    SELECT file_key, any_value(observed_at) AS observed_at, any_value(landed_at) AS landed_at, symbol,
           max(p) FILTER (WHERE reason IS NULL) AS price_usd,
           CASE WHEN count(*) FILTER (WHERE reason IS NULL) > 0 THEN NULL ELSE arg_min(reason, raw) END AS reason
    FROM rs GROUP BY file_key, symbol
    UNION ALL
    SELECT file_key, observed_at, landed_at, NULL, NULL, CASE kind WHEN 'empty' THEN 'empty_payload' ELSE 'malformed_json' END
    FROM doc WHERE kind IN ('empty', 'malformed')
), sq AS (
    SELECT symbol, observed_at, price_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, observed_at ORDER BY landed_at DESC, price_usd DESC) AS rn
        FROM v WHERE reason IS NULL AND observed_at IS NOT NULL
    ) WHERE rn = 1
), new_sat AS (
    SELECT sha256(replace(replace(upper(symbol), 'ẞ', 'SS'), 'ß', 'SS')) AS h_crypto_hash_key, observed_at, price_usd
    FROM sq
    WHERE NOT EXISTS (SELECT 1 FROM sat_prices s WHERE s.h_crypto_hash_key = sha256(replace(replace(upper(sq.symbol), 'ẞ', 'SS'), 'ß', 'SS')) AND s.observed_at = sq.observed_at)
)
SELECT h_crypto_hash_key, observed_at, price_usd, TIMESTAMPTZ '2024-04-05 13:00:00+00' AS load_date, 'API_COINGECKO' AS record_source
FROM new_sat WHERE CAST(timezone('UTC', observed_at) AS DATE) >= DATE '2024-02-01' AND CAST(timezone('UTC', observed_at) AS DATE) < DATE '2024-02-08'
