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
), h AS (
    SELECT DISTINCT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour FROM q
), n AS (
    SELECT symbol, hour, lead(hour) OVER (PARTITION BY symbol ORDER BY hour) AS nxt FROM h
)
SELECT symbol, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(hour)) // 3600000000 AS BIGINT) - 1 AS hours
FROM n WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(hour) > 3600000000
