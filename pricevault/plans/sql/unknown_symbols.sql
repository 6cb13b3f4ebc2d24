WITH t AS (
    SELECT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, tick_id, observed_at
    FROM price_ticks WHERE symbol IS NOT NULL
)
SELECT symbol, count(DISTINCT tick_id) AS ticks, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM t WHERE symbol <> '' AND symbol NOT IN (SELECT coin_id FROM coins) GROUP BY symbol
