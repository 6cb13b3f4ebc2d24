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
), s AS (
    SELECT symbol, observed_at, price_usd,
           CASE WHEN lag(price_usd) OVER w IS NULL OR lag(price_usd) OVER w <> price_usd THEN 1 ELSE 0 END AS brk
    FROM q WINDOW w AS (PARTITION BY symbol ORDER BY observed_at)
), g AS (
    SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY observed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s
)
SELECT symbol, min(observed_at) AS run_start, max(observed_at) AS run_end, count(*) AS quotes, min(price_usd) AS price_usd
FROM g GROUP BY symbol, run HAVING count(*) >= 3
