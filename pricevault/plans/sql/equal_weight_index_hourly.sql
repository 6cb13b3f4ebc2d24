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
    SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour,
           arg_max(price_usd, observed_at) AS close
    FROM q GROUP BY 1, 2
), hret AS (
    SELECT symbol, hour,
           CASE WHEN lag(hour) OVER w = hour - INTERVAL 1 HOUR AND lag(close) OVER w <> 0
                THEN close / lag(close) OVER w - 1 END AS ret
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY hour)
), h AS (
    SELECT hour, count(*) AS coins, avg(ret) AS mean_return FROM hret WHERE ret IS NOT NULL GROUP BY hour
)
SELECT hour, coins, mean_return,
       100 * product(1 + mean_return) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM h
