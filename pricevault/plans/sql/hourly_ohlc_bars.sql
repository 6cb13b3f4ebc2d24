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
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour,
       arg_min(price_usd, observed_at) AS open, max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, observed_at) AS close, count(*) AS n, sum(volume_usd) AS volume
FROM q GROUP BY 1, 2
