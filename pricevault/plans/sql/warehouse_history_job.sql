WITH r AS (
    SELECT lower(h.symbol) AS symbol, s.observed_at, s.price_usd, s.load_date
    FROM sat_prices s JOIN hub_coins h ON h.h_crypto_hash_key = s.h_crypto_hash_key
    WHERE s.observed_at IS NOT NULL AND s.price_usd IS NOT NULL AND NOT isnan(s.price_usd)
), w AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, observed_at ORDER BY load_date, price_usd DESC) AS n FROM r
)
SELECT w.symbol, w.observed_at, c.ticker, c.coin_name, w.price_usd, w.load_date
FROM w LEFT JOIN coins c ON c.coin_id = w.symbol WHERE n = 1
