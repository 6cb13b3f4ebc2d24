SELECT h.h_crypto_hash_key, h.symbol, h.record_source AS hub_record_source, s.price_usd, s.load_date,
       s.record_source AS sat_record_source, s.observed_at
FROM hub_coins h JOIN sat_prices s ON h.h_crypto_hash_key = s.h_crypto_hash_key
