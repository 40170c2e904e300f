-- The price history after ingesting every landed page: stored rows plus the new first writes.
SELECT coin_id, snapshot_timestamp, price_usd, market_cap, volume_24h, price_change_pct_24h,
       circulating_supply, market_cap_rank
FROM price_snapshots
UNION ALL
SELECT * FROM {{append_snapshots}} a
