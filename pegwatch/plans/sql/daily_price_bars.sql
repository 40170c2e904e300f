SELECT coin_id, CAST(snapshot_timestamp AS DATE) AS day,
       arg_min(price_usd, snapshot_timestamp) AS open, max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, snapshot_timestamp) AS close, count(*) AS snapshots,
       arg_max_null(volume_24h, snapshot_timestamp) AS volume_24h, arg_max(market_cap, snapshot_timestamp) AS market_cap
FROM price_snapshots GROUP BY 1, 2
