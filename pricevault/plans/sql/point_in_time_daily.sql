WITH k AS (
    SELECT DISTINCT h_crypto_hash_key FROM hub_coins
), t AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-02 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 24 HOUR)) AS snapshot_at
), c AS (
    SELECT k.h_crypto_hash_key, t.snapshot_at, s.observed_at, s.price_usd,
           row_number() OVER (PARTITION BY k.h_crypto_hash_key, t.snapshot_at
                              ORDER BY s.observed_at DESC, s.load_date DESC, s.price_usd DESC) AS rn
    FROM k CROSS JOIN t
    LEFT JOIN sat_prices s ON s.h_crypto_hash_key = k.h_crypto_hash_key AND s.observed_at <= t.snapshot_at
         AND s.price_usd IS NOT NULL AND s.observed_at IS NOT NULL
)
SELECT h_crypto_hash_key, snapshot_at, observed_at, price_usd FROM c WHERE rn = 1
