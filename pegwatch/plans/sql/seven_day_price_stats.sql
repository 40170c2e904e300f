-- High, low, mean and count per asset over the seven-day window.
SELECT coin_id, max(price_usd) AS high, min(price_usd) AS low, avg(price_usd) AS avg_price, count(*)::BIGINT AS snapshots
FROM {{asset_price_history}} h GROUP BY coin_id
