WITH f AS (
    SELECT h_crypto_hash_key, observed_at, min(load_date) AS load_date FROM sat_prices
    WHERE observed_at IS NOT NULL GROUP BY 1, 2
), n AS (SELECT load_date, count(*) AS new_observations FROM f GROUP BY 1),
p AS (
    SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE observed_at IS NULL) AS null_observed FROM sat_prices GROUP BY 1
)
SELECT p.load_date, p.rows, p.null_observed, coalesce(n.new_observations, 0) AS new_observations,
       p.rows - p.null_observed - coalesce(n.new_observations, 0) AS repeated_rows
FROM p LEFT JOIN n ON p.load_date = n.load_date
