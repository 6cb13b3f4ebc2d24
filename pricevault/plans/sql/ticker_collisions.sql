SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, count(*) AS coins,
       list_sort(list(coin_id)) AS coin_ids
FROM coins WHERE ticker IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
