WITH clean AS (
    SELECT DISTINCT tick_id, lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, observed_at, price_usd
    FROM price_ticks
    WHERE symbol IS NOT NULL AND observed_at IS NOT NULL AND price_usd IS NOT NULL
      AND NOT isnan(price_usd) AND isfinite(price_usd) AND price_usd >= 0
)
SELECT symbol, observed_at, count(DISTINCT tick_id) AS n_ticks, count(DISTINCT price_usd) AS n_prices,
       min(price_usd) AS min_price, max(price_usd) AS max_price
FROM clean WHERE symbol <> '' GROUP BY 1, 2 HAVING count(DISTINCT price_usd) >= 2
