WITH s AS (
    SELECT DISTINCT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM price_ticks
    WHERE symbol IS NOT NULL AND observed_at IS NOT NULL AND price_usd IS NOT NULL
      AND NOT isnan(price_usd) AND isfinite(price_usd) AND price_usd >= 0
)
SELECT sha256(replace(replace(upper(symbol), 'ẞ', 'SS'), 'ß', 'SS')) AS h_crypto_hash_key, symbol, 'API_COINGECKO' AS record_source FROM s WHERE symbol <> ''
