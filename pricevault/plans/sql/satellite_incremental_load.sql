WITH clean AS (
    SELECT tick_id,
           lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
           observed_at, price_usd, volume_usd, ingested_at
    FROM price_ticks
    WHERE symbol IS NOT NULL AND observed_at IS NOT NULL AND price_usd IS NOT NULL
      AND NOT isnan(price_usd) AND isfinite(price_usd) AND price_usd >= 0
), q AS (
    SELECT tick_id, symbol, observed_at, price_usd, volume_usd, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, observed_at
                                       ORDER BY ingested_at DESC, price_usd DESC, tick_id DESC) AS rn
          FROM clean WHERE symbol <> '')
    WHERE rn = 1
)
SELECT sha256(replace(replace(upper(q.symbol), 'ẞ', 'SS'), 'ß', 'SS')) AS h_crypto_hash_key, q.observed_at, q.price_usd,
       TIMESTAMPTZ '2024-04-05 13:00:00+00' AS load_date, 'API_COINGECKO' AS record_source
FROM q
WHERE NOT EXISTS (
    SELECT 1 FROM sat_prices s
    WHERE s.h_crypto_hash_key = sha256(replace(replace(upper(q.symbol), 'ẞ', 'SS'), 'ß', 'SS'))
      AND s.observed_at = q.observed_at
)
