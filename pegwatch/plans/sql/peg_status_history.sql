-- Peg status at every stored hour of each asset classified Tier S now.
SELECT coin_id, snapshot_timestamp, price_usd, (price_usd - 1.0::DOUBLE) * 100.0::DOUBLE AS deviation_pct,
       CASE WHEN abs((price_usd - 1.0::DOUBLE) * 100.0::DOUBLE) > 3 THEN 'Off-peg'
            WHEN abs((price_usd - 1.0::DOUBLE) * 100.0::DOUBLE) > 1 THEN 'Drift' ELSE 'Healthy' END AS status
FROM price_snapshots
WHERE coin_id IN (SELECT coin_id FROM coin_classifications WHERE tier = 'TIER_S_STABLECOIN')
