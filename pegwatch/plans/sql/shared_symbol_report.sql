-- Tickers other than '' held by two or more assets, with their sorted ids.
SELECT symbol, count(DISTINCT coin_id)::BIGINT AS assets, list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coins WHERE symbol <> '' GROUP BY symbol HAVING count(DISTINCT coin_id) >= 2
