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
    SELECT symbol, observed_at, price_usd, volume_usd,
           lag(price_usd) OVER (PARTITION BY symbol ORDER BY observed_at) AS prev_price
    FROM q
), r2 AS (
    SELECT *, price_usd - prev_price AS change,
           CASE WHEN prev_price <> 0 THEN (price_usd - prev_price) / prev_price END AS ret
    FROM r
), d AS (
    SELECT symbol, CAST(timezone('UTC', observed_at) AS DATE) AS day,
           arg_min(price_usd, observed_at) AS open, max(price_usd) AS high, min(price_usd) AS low,
           arg_max(price_usd, observed_at) AS close, count(*) AS n, sum(volume_usd) AS volume,
           CASE WHEN sum(volume_usd) <> 0 THEN sum(price_usd * volume_usd) / sum(volume_usd) END AS vwap,
           stddev_samp(ret) AS intraday_vol
    FROM r2 GROUP BY 1, 2
)
SELECT symbol, day, open, high, low, close, n, volume, vwap,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return,
       intraday_vol
FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day)
