WITH t AS (
    SELECT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS norm, symbol, tick_id
    FROM price_ticks WHERE symbol IS NOT NULL
), per_raw AS (
    SELECT norm, symbol, count(DISTINCT tick_id) AS ticks FROM t WHERE norm <> '' GROUP BY 1, 2
)
SELECT norm AS symbol, symbol AS raw_symbol, ticks FROM per_raw
WHERE norm IN (SELECT norm FROM per_raw GROUP BY norm HAVING count(*) >= 2)
