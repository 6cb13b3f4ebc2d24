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
    SELECT symbol, CAST(timezone('UTC', observed_at) AS DATE) AS day, arg_max(price_usd, observed_at) AS close FROM q GROUP BY 1, 2
), dr AS (
    SELECT symbol, day,
           CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
    FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day)
), ranked AS (
    SELECT day, 'gain' AS direction,
           CAST(row_number() OVER (PARTITION BY day ORDER BY daily_return DESC, symbol ASC) AS INTEGER) AS rank,
           symbol, daily_return
    FROM dr WHERE daily_return IS NOT NULL
    UNION ALL
    SELECT day, 'loss' AS direction,
           CAST(row_number() OVER (PARTITION BY day ORDER BY daily_return ASC, symbol ASC) AS INTEGER) AS rank,
           symbol, daily_return
    FROM dr WHERE daily_return IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
