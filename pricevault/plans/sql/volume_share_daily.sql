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
), d AS (
    SELECT symbol, CAST(timezone('UTC', observed_at) AS DATE) AS day, sum(volume_usd) AS volume FROM q GROUP BY 1, 2
)
SELECT symbol, day, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY day) <> 0 THEN volume / sum(volume) OVER (PARTITION BY day) END AS share
FROM d WHERE volume IS NOT NULL
