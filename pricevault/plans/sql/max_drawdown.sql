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
), m AS (
    SELECT symbol, observed_at, price_usd,
           max(price_usd) OVER (PARTITION BY symbol ORDER BY observed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM q
), dd AS (
    SELECT *, CASE WHEN peak = 0 THEN 0.0 ELSE 1 - price_usd / peak END AS dd FROM m
), best AS (
    SELECT symbol, max(dd) AS max_drawdown FROM dd GROUP BY symbol
), trough AS (
    SELECT d.symbol, b.max_drawdown, min(d.observed_at) AS trough_at
    FROM dd d JOIN best b ON d.symbol = b.symbol AND d.dd = b.max_drawdown GROUP BY 1, 2
), withpeak AS (
    SELECT t.symbol, t.max_drawdown, t.trough_at,
           (SELECT min(x.observed_at) FROM m x
             WHERE x.symbol = t.symbol AND x.observed_at <= t.trough_at
               AND x.price_usd = (SELECT y.peak FROM m y WHERE y.symbol = t.symbol AND y.observed_at = t.trough_at)) AS peak_at
    FROM trough t
)
SELECT symbol, max_drawdown,
       CASE WHEN max_drawdown > 0 THEN peak_at END AS peak_at,
       CASE WHEN max_drawdown > 0 THEN trough_at END AS trough_at
FROM withpeak
