SELECT DISTINCT symbol, sha256(replace(replace(upper(symbol), 'ẞ', 'SS'), 'ß', 'SS')) AS h_crypto_hash_key
FROM price_ticks WHERE symbol IS NOT NULL
