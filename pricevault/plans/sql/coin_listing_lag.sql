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
), f AS (
    SELECT symbol, min(observed_at) AS first_quote_at FROM q GROUP BY symbol
)
SELECT c.coin_id, c.listed_on, f.first_quote_at,
       CAST(datediff('day', c.listed_on, CAST(timezone('UTC', f.first_quote_at) AS DATE)) AS BIGINT) AS lag_days,
       datediff('day', c.listed_on, CAST(timezone('UTC', f.first_quote_at) AS DATE)) < 0 AS quoted_before_listing
FROM coins c LEFT JOIN f ON c.coin_id = f.symbol
