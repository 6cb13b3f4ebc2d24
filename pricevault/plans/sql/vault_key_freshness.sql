WITH keys AS (
    SELECT h_crypto_hash_key, min(lower(symbol)) AS symbol FROM hub_coins GROUP BY 1
), obs AS (
    SELECT h_crypto_hash_key, observed_at, min(load_date) AS first_loaded
    FROM sat_prices WHERE observed_at IS NOT NULL GROUP BY 1, 2
), latest AS (
    SELECT h_crypto_hash_key, max(observed_at) AS last_observed_at, arg_max(first_loaded, observed_at) AS first_loaded_at
    FROM obs GROUP BY 1
), last_load AS (SELECT max(load_date) AS t FROM sat_prices)
SELECT k.h_crypto_hash_key, k.symbol, l.last_observed_at, l.first_loaded_at,
       CAST(floor((epoch_us((SELECT t FROM last_load)) - epoch_us(l.last_observed_at)) / 3600000000) AS BIGINT) AS lag_hours,
       l.last_observed_at IS NULL
         OR floor((epoch_us((SELECT t FROM last_load)) - epoch_us(l.last_observed_at)) / 3600000000) > 48 AS is_stale
FROM keys k LEFT JOIN latest l ON k.h_crypto_hash_key = l.h_crypto_hash_key
