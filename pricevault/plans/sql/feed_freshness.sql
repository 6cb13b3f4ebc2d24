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
), l AS (
    SELECT symbol, max(observed_at) AS last_observed_at FROM q
    WHERE observed_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY symbol
)
SELECT c.coin_id, l.last_observed_at,
       CAST(floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00' - l.last_observed_at) / 60) AS BIGINT) AS staleness_minutes,
       l.last_observed_at IS NULL OR floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00' - l.last_observed_at) / 60) > 60 AS is_stale
FROM coins c LEFT JOIN l ON c.coin_id = l.symbol
