WITH f AS (
    SELECT lower(symbol) AS symbol, record_source FROM hub_coins
), k AS (
    SELECT sha256(replace(replace(upper(symbol), 'ẞ', 'SS'), 'ß', 'SS')) AS h_crypto_hash_key, symbol, record_source FROM f
)
SELECT h_crypto_hash_key, min(symbol) AS symbol,
       CASE WHEN bool_or(record_source = 'API_COINGECKO') THEN 'API_COINGECKO' ELSE min(record_source) END AS record_source
FROM k GROUP BY 1
