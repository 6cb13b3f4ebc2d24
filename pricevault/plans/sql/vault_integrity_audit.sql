SELECT 'duplicate_hub_keys' AS check_name,
       (SELECT count(*) FROM (SELECT h_crypto_hash_key FROM hub_coins GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'key_mismatch', (SELECT count(*) FROM hub_coins WHERE h_crypto_hash_key <> sha256(replace(replace(upper(symbol), 'ẞ', 'SS'), 'ß', 'SS')))
UNION ALL
SELECT 'orphan_satellite_rows', (SELECT count(*) FROM sat_prices WHERE h_crypto_hash_key NOT IN (SELECT h_crypto_hash_key FROM hub_coins))
UNION ALL
SELECT 'hub_without_history', (SELECT count(DISTINCT h_crypto_hash_key) FROM hub_coins WHERE h_crypto_hash_key NOT IN (SELECT h_crypto_hash_key FROM sat_prices))
UNION ALL
SELECT 'repeated_observations',
       (SELECT count(*) FROM sat_prices WHERE observed_at IS NOT NULL)
       - (SELECT count(*) FROM (SELECT DISTINCT h_crypto_hash_key, observed_at FROM sat_prices WHERE observed_at IS NOT NULL))
