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
), bars AS (
    SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour, arg_max(price_usd, observed_at) AS close
    FROM q WHERE observed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1, 2
), grid AS (
    SELECT symbol, unnest(generate_series(min(hour), TIMESTAMPTZ '2024-03-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour
    FROM bars GROUP BY symbol
)
SELECT g.symbol, g.hour,
       last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_usd,
       b.close IS NULL AS filled
FROM grid g LEFT JOIN bars b ON g.symbol = b.symbol AND g.hour = b.hour
