WITH j AS (
    SELECT DISTINCT h_crypto_hash_key, lower(symbol) AS symbol FROM hub_coins
), r AS (
    SELECT j.symbol, s.price_usd, s.observed_at, s.load_date
    FROM j JOIN sat_prices s ON j.h_crypto_hash_key = s.h_crypto_hash_key
    WHERE s.price_usd IS NOT NULL
), loads AS (
    SELECT DISTINCT symbol, load_date FROM r
), g AS (
    SELECT l.symbol, l.load_date, x.price_usd, x.observed_at,
           row_number() OVER (PARTITION BY l.symbol, l.load_date
                              ORDER BY x.observed_at DESC NULLS LAST, x.load_date DESC, x.price_usd DESC) AS rn
    FROM loads l JOIN r x ON x.symbol = l.symbol AND x.load_date <= l.load_date
), gold AS (
    SELECT symbol, load_date, price_usd, observed_at,
           lag(price_usd) OVER (PARTITION BY symbol ORDER BY load_date) AS previous_price,
           row_number() OVER (PARTITION BY symbol ORDER BY load_date) AS k
    FROM g WHERE rn = 1
)
SELECT load_date, symbol, previous_price, price_usd, observed_at, price_usd - previous_price AS change
FROM gold WHERE k = 1 OR previous_price <> price_usd
