WITH j AS (
    SELECT DISTINCT h.h_crypto_hash_key, lower(h.symbol) AS symbol FROM hub_coins h
), r AS (
    SELECT j.symbol, s.price_usd, s.observed_at, s.load_date,
           row_number() OVER (PARTITION BY j.symbol ORDER BY s.observed_at DESC NULLS LAST, s.load_date DESC, s.price_usd DESC) AS rn
    FROM j JOIN sat_prices s ON j.h_crypto_hash_key = s.h_crypto_hash_key
    WHERE s.price_usd IS NOT NULL
)
SELECT symbol, price_usd, observed_at, load_date FROM r WHERE rn = 1
