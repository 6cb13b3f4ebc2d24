WITH h AS (SELECT DISTINCT lower(symbol) AS coin_id FROM hub_coins)
SELECT coin_id, 'not_in_hub' AS status FROM coins WHERE coin_id NOT IN (SELECT coin_id FROM h)
UNION ALL
SELECT coin_id, 'not_in_coins' FROM h WHERE coin_id NOT IN (SELECT coin_id FROM coins)
