WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY h_crypto_hash_key, observed_at
                                 ORDER BY load_date ASC, price_usd IS NULL ASC, price_usd DESC, record_source ASC) AS rn
    FROM sat_prices WHERE observed_at IS NOT NULL
), c AS (
    SELECT h_crypto_hash_key, observed_at, price_usd FROM r WHERE rn = 1 AND price_usd IS NOT NULL
), l AS (
    SELECT *, lag(price_usd) OVER (PARTITION BY h_crypto_hash_key ORDER BY observed_at) AS prev FROM c
)
SELECT h_crypto_hash_key, observed_at, price_usd FROM l WHERE prev IS NULL OR prev <> price_usd
