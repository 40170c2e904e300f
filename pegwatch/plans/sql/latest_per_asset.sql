-- Each asset's own newest snapshot.
SELECT coin_id, snapshot_timestamp, price_usd, market_cap, volume_24h, price_change_pct_24h, circulating_supply,
       market_cap_rank
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp DESC) AS rn FROM price_snapshots)
WHERE rn = 1
