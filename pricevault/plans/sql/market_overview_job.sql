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
), r AS (
    SELECT * FROM q WHERE observed_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), s AS (
    SELECT symbol, max(observed_at) AS observed_at, arg_max(price_usd, observed_at) AS price_usd,
           arg_max(price_usd, observed_at) FILTER (WHERE observed_at <= TIMESTAMPTZ '2024-03-31 23:00:00+00') AS p1,
           arg_max(price_usd, observed_at) FILTER (WHERE observed_at <= TIMESTAMPTZ '2024-03-31 00:00:00+00') AS p24,
           arg_max(price_usd, observed_at) FILTER (WHERE observed_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00') AS p168,
           sum(volume_usd) FILTER (WHERE observed_at > TIMESTAMPTZ '2024-03-31 00:00:00+00') AS volume_24h
    FROM r GROUP BY symbol
)
SELECT s.symbol, c.ticker, c.coin_name, s.observed_at, s.price_usd,
       s.price_usd / nullif(p1, 0) - 1 AS change_1h, s.price_usd / nullif(p24, 0) - 1 AS change_24h, s.price_usd / nullif(p168, 0) - 1 AS change_7d,
       volume_24h, row_number() OVER (ORDER BY round(volume_24h, 2) DESC NULLS LAST, s.symbol) AS volume_rank
FROM s LEFT JOIN coins c ON c.coin_id = s.symbol
