-- Rows from seven days before the reporting time onward.
SELECT coin_id, snapshot_timestamp, price_usd, volume_24h, market_cap FROM price_snapshots
WHERE snapshot_timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 7 DAY
