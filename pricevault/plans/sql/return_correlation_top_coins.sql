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
), top AS (
    SELECT symbol FROM q GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 20
), r AS (
    SELECT h.symbol, h.hour, h.ret FROM hret h JOIN top t ON h.symbol = t.symbol WHERE h.ret IS NOT NULL
), pairs AS (
    SELECT a.symbol AS sym_a, b.symbol AS sym_b FROM top a JOIN top b ON a.symbol < b.symbol
), j AS (
    SELECT a.symbol AS sym_a, b.symbol AS sym_b, a.ret AS x, b.ret AS y
    FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol
), s AS (
    SELECT sym_a, sym_b, count(*) AS n, corr(x, y) AS c, min(x) AS lox, max(x) AS hix, min(y) AS loy, max(y) AS hiy
    FROM j GROUP BY 1, 2
)
SELECT p.sym_a, p.sym_b, coalesce(s.n, 0) AS n_hours,
       CASE WHEN s.n >= 3 AND s.lox < s.hix AND s.loy < s.hiy THEN s.c END AS correlation
FROM pairs p LEFT JOIN s ON p.sym_a = s.sym_a AND p.sym_b = s.sym_b
