-- Every stored hour with volume above twice a positive cap, graded.
SELECT coin_id, snapshot_timestamp, volume_24h / market_cap AS turnover_ratio,
       CASE WHEN volume_24h > 5 * market_cap THEN 'extreme' ELSE 'high' END AS level
FROM price_snapshots WHERE market_cap > 0 AND volume_24h > 2 * market_cap
