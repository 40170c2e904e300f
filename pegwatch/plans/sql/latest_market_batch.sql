-- Rows at the newest snapshot hour of the whole history, for assets in the dimension.
SELECT s.coin_id, c.symbol, c.name, s.snapshot_timestamp, s.price_usd, s.market_cap, s.volume_24h, s.market_cap_rank
FROM price_snapshots s JOIN coins c USING (coin_id)
WHERE s.snapshot_timestamp = (SELECT max(snapshot_timestamp) FROM price_snapshots)
