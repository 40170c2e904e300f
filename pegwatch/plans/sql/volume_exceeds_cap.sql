-- Newest-batch rows whose volume is strictly above a positive cap.
SELECT coin_id, symbol, name, market_cap, volume_24h, market_cap_rank, volume_24h / market_cap AS turnover
FROM {{latest_market_batch}} b WHERE market_cap > 0 AND volume_24h > market_cap
