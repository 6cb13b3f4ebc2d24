WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY h_crypto_hash_key, observed_at
                                 ORDER BY load_date ASC, price_usd IS NULL ASC, price_usd DESC, record_source ASC) AS rn
    FROM sat_prices WHERE observed_at IS NOT NULL
)
SELECT h_crypto_hash_key, price_usd, load_date, record_source, observed_at FROM r WHERE rn = 1
UNION ALL
SELECT DISTINCT h_crypto_hash_key, price_usd, load_date, record_source, observed_at FROM sat_prices WHERE observed_at IS NULL
